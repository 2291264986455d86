"""Structured Streaming versions of the jobs, reading Parquet files from inbox directories.

Each job checkpoints its progress under `<output>/checkpoints`. When restarted with the same output
path, it resumes without losing or duplicating rows.
"""
