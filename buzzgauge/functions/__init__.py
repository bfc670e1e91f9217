"""Column expressions for tokenization, event time, engagement and outlier detection."""
