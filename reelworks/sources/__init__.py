"""Data sources and sinks: the export, the warehouse and shared scratch storage."""
