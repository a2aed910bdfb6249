"""Warehouse data quality reports: checks, reconciliations, feed profiles and run health."""
