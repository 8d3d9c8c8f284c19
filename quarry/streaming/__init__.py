"""Structured Streaming jobs: review upserts, running review statistics and streaming counts."""
