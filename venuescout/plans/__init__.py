"""DataFrame transformations that define each table and report."""
