"""Declared schemas, typed readers and table writers."""
