"""Structured Streaming jobs: incremental file ingestion with checkpoints, schema
widening and rescue, payload flattening, and the logistics silver streams."""
