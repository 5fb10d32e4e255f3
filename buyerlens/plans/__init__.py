"""Batch jobs that write tables: Bronze, Silver, Gold, upserts and validated publishing."""
