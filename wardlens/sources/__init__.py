"""Declared schemas, checked table reading, staged session tables and a bucketed store of tables."""
