"""Movie-rating analytics on Apache Spark: from raw text files to reports, tables and models."""

__version__ = "0.2.0"
