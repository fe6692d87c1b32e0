"""Data sources and sinks: CSV exports, typed tables, the warehouse and output documents."""
