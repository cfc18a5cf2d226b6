"""Analytics for very large libraries of plain-text books, built on PySpark."""

__version__ = "0.1.0"
