"""restock: Spark jobs that explain and predict which purchased items are sent back.

Subpackages: `sources` (schemas, readers, writers), `functions` (column expressions
and tail probabilities), `operators` (DataFrame operators), `plans` (one function
per query, taking a session and a data folder) and `streaming` (streaming jobs).
"""
