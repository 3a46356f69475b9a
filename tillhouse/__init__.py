"""Tillhouse: PySpark jobs for a device retailer's data lake, warehouse, reports and ML models."""

__version__ = "0.1.0"
