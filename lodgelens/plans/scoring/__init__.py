"""Rating class prediction for listings submitted as scoring requests."""
