"""Batch jobs that read input paths and write output paths.

Each job writes named tables under its output directory and returns the written tables. Rerunning a
job, even after an interruption, overwrites those tables and leaves the rest of the directory
untouched.
"""
