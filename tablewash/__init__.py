"""Clean, profile, reconcile and load messy tables with PySpark."""

__version__ = "0.1.0"
