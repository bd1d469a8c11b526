"""General-purpose DataFrame operators: spatial joins, graph algorithms, similarity search and skew handling."""
