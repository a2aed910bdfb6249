"""Data sources and sinks: the warehouse, exports, landing files and API responses."""
