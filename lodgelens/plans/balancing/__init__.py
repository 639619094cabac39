"""Sample weighting and resampling to handle class imbalance in training data."""
