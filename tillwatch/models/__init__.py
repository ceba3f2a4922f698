"""The vectorised arithmetic that tasks apply to their own batches of rows."""
