"""A retail sales mart on Spark: extract, clean, load, validate, report and predict."""

__version__ = "0.1.0"
