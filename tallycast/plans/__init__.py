"""Batch jobs that read raw inputs and write tables to an output directory."""
