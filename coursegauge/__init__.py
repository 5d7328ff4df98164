"""Apache Spark analytics for online course catalogs, reviews and learners."""

__version__ = "0.1.0"
