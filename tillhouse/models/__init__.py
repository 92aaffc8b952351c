"""Models trained with Spark and evaluated on held-out data."""
