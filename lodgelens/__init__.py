"""Spark jobs that extract, validate, clean, explore and classify short-stay rental listings."""

__version__ = "0.1.0"
