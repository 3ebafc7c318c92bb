"""gavel: scoring, feature marts and price models for auction-market data on Spark.

Every job is a function from Spark DataFrames to a DataFrame (or a fitted
model), expressed with the DataFrame API so that Catalyst plans the joins,
aggregations and windows and the work scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "models", "streaming"]
