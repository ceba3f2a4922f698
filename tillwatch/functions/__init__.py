"""Row-level Spark column expressions shared by batch and streaming jobs."""
