"""Table operators: ordering, encoding, splitting, scaling, windows, metrics,
decomposition, image transforms and distributed training."""
