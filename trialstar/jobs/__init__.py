"""Batch jobs that execute plans and publish the results. Every job is safe to rerun."""
