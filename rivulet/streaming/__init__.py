"""Structured Streaming: sources as streams, runners and stateful processors."""
