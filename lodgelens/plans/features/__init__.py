"""Feature engineering, feature selection and train/test splitting for the cleaned table."""
