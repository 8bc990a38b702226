"""Training, applying and evaluating models with Spark MLlib."""
