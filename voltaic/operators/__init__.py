"""DataFrame-in, DataFrame-out operators of the battery-swap domain."""
