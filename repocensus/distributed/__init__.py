"""General-purpose distributed algorithms that stay parallel under heavy key skew."""
