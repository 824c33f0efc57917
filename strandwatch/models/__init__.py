"""Model training and inference for sequences and logs on Spark."""
