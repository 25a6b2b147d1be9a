"""Batch jobs: each reads from paths, composes the operators and publishes to an output folder."""
