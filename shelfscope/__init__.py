"""PySpark analytics for product catalogues and customer reviews."""

__version__ = "0.1.0"
