"""Clean, load and report on sales transactions with PySpark."""

__version__ = "0.2.0"
