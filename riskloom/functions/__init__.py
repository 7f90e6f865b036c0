"""Column-level helpers that build Spark SQL expression strings."""
