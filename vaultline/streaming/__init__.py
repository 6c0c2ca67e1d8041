"""Structured Streaming jobs that reuse the batch transforms micro-batch by micro-batch."""
