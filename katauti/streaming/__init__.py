"""Structured Streaming jobs that incrementally update audit results as files arrive.

Late data is never dropped, and each job matches its batch equivalent however the input is split into micro-batches.
Each job stores its checkpoint and tables in a single output folder and resumes from there on restart.
"""
