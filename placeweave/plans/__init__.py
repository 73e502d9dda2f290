"""Batch jobs: each reads stored inputs, runs one or more steps and publishes stored outputs."""
