"""Warehouse jobs for staging, normalization, star schema loading, serving and maintenance."""
