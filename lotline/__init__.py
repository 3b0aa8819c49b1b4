"""Building-permit analytics on Spark: how many dwellings were permitted, where, and at what density."""

__version__ = "0.1.0"
