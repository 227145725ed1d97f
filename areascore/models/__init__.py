"""Statistical models, each fitted with Spark and evaluated on held-out data."""
