"""DataFrame-to-DataFrame building blocks. Operators are lazy: none runs an
action, so callers compose them into one plan for the optimizer."""
