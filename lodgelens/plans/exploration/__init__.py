"""Exploratory analysis of listings and tables for the exploration dashboard."""
