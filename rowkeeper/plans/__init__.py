"""Batch jobs: operators composed into steps that read and commit warehouse tables."""
