"""Ingestion of the bulk export and scraped records, and their union into the merged table."""
