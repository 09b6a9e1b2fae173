"""Readers and cleaners for the raw inputs: reports, feed files, populations and boundaries."""
