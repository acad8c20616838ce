"""Column expressions (dates, calendar, prices) and distribution tail probabilities."""
