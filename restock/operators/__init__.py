"""DataFrame operators: features, sequencing, joins, quality, profiling, tests, metrics, splits, encoders, models."""
