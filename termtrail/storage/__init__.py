"""Shared storage: folders, scratch space and tables updated across runs."""
