"""DataFrame transformations that are independent of storage location."""
