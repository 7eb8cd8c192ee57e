"""Scans, sinks, staged intermediates, binary key/value files and catalog tables."""
