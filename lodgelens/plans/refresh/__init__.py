"""End-to-end pipeline from stored pages and raw sources to a trained model."""
