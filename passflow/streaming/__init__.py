"""Streaming ingest of fare-gate taps from the message bus."""
