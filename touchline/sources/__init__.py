"""Data sources and sinks: downloads, CSV files, input tables and the warehouse."""
