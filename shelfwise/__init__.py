"""Book-catalogue ingestion, integrity and analytics on Spark DataFrames."""

__version__ = "0.1.0"
