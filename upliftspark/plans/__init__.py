"""Batch jobs that read inputs, compose operators and models, and publish outputs."""
