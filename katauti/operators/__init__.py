"""Audit rules implemented as DataFrame transformations."""
