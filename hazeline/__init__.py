"""Air-quality analytics on PySpark: ingest four feeds, summarize them, forecast and serve the results."""

__version__ = "0.1.0"
