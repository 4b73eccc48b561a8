"""Apartment price analytics on Spark: from raw sales records to price models and error reports."""

__version__ = "0.1.0"
