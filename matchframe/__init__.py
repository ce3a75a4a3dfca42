"""Data cleaning, reporting and match prediction for league football on Spark."""

__version__ = "0.1.0"
