"""Continuous warehouse ingestion with Structured Streaming.

Each stream stores its checkpoint in the warehouse, alongside its output tables, so it resumes after a restart
without data loss or duplicates. No stream drops late-arriving rows.
"""
