"""Structured Streaming jobs that incrementally update permit tables and totals as reports arrive."""
