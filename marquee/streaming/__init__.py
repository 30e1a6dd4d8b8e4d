"""Structured Streaming jobs and the keyed, replay-safe upserts they write with."""
