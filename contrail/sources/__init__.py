"""Scans of landed snapshot files and registry dumps, and table reads and writes."""
