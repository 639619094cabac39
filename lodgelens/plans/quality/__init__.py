"""Validation and data quality reporting for listings."""
