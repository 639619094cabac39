"""Evaluation and comparison of training runs from their logged predictions."""
