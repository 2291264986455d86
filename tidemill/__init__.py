"""Tidemill turns raw HTML pages, API responses and export files into publishable Spark tables."""

__version__ = "0.1.0"
