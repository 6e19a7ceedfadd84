"""Batch jobs: loads, model builds, restores and maintenance of one warehouse environment."""
