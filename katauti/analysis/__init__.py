"""Audit analyses of the input data and the reconciliation results."""
