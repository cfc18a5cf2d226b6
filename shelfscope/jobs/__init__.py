"""Batch jobs: each takes input and output paths and writes its results."""
