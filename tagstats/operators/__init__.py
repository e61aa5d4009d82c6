"""DataFrame-to-DataFrame operators: validation, cleaning, counting, ranking and analysis."""
