"""csvtide: event-driven CSV ingestion on Apache Spark.

Object-store upload notifications are decoded and routed with column
expressions, CSV objects are tokenised, typed and published as catalog
tables, and a register of seen eTags is kept current.  Every step is a
DataFrame transformation, so the same code serves batch jobs and
Structured Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
