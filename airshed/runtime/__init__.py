"""Shared runtime utilities: session setup, settings, file system access and scratch space."""
