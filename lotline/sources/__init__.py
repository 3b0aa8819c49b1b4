"""Readers and writers: input tables, workbooks, CSV, GeoJSON and the output store."""
