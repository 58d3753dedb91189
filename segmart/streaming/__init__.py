"""Structured Streaming jobs: running word counts, scoring, ingest, request and label counts.

Every stream keeps its progress and state in a checkpoint folder, and every
sink is idempotent per micro-batch, so a stopped job resumes where it left
off without losing or repeating a row.
"""
