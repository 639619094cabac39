"""Comparisons, builders of small inputs and brute-force versions of the operators."""
