"""Batch jobs that chain operators to read inputs and write outputs and reports."""
