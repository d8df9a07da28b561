"""DataFrame transformations. This package does not write to tables."""
