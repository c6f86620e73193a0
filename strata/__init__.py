"""A Bronze, Silver and Gold retail data lake, built from plain PySpark DataFrames."""

__version__ = "0.1.0"
