"""Landed-data sources and sinks: declared schemas, drift-tolerant scans, seeds and payloads."""
