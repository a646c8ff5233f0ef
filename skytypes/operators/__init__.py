"""DataFrame transformations that take column names and are independent of storage paths."""
