"""DataFrame-in, DataFrame-out operators of the case pipeline."""
