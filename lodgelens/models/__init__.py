"""Feature encoding, class balancing, classifiers, hyperparameter tuning and model persistence."""
