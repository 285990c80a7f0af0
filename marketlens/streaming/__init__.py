"""Structured Streaming jobs: fact enrichment from the topic and live views."""
