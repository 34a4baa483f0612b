"""DataFrame transformations. A few write intermediate results to shared storage."""
