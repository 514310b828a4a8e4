"""Daily city reporting and analytics for a bike-rental service, built on PySpark."""

__version__ = "0.1.0"
