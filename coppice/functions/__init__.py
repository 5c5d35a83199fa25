"""Column expressions: feature paths, outcome rates, statistics, text and time."""
