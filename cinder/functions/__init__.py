"""Column-expression helpers: keyed randomness, array arithmetic and wave features."""
