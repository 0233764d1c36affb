"""Batch jobs that build, restate, audit and publish stored models."""
