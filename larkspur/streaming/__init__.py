"""Structured Streaming: file and log sources, windowed aggregates with
watermarks, and sinks that survive restarts and replayed micro-batches."""
