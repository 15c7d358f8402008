"""Batch jobs that move data: snapshot, load, export, compaction and end-to-end pipelines."""
