"""Batch jobs that run a plan and publish the result to a warehouse."""
