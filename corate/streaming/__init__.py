"""Structured Streaming: message sources, the ingest command and live activity."""
