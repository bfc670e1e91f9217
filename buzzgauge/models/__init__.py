"""Models fitted on Spark: trends, forecasts, clusters, topics and word similarity."""
