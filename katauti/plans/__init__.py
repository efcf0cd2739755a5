"""Jobs that read inputs from storage, apply the operators and write named tables to an output directory.

All steps of an audit share one output directory, so downstream steps can read the tables written by upstream steps.
"""
