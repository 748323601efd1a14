"""Declared schemas, readers, stage tables and sinks."""
