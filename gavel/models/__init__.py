"""Model preparation, fitting, search and evaluation on Spark and MLlib."""
