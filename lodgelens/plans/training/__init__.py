"""Classifier training, hyperparameter tuning, run tracking and model publishing."""
