"""Retail analytics on PySpark, from raw ERP exports to forecasts and recommendations."""

__version__ = "0.1.0"
