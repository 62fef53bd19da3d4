"""Structured Streaming stages: raw ingest, cleaned change log, gold aggregates, alerts."""
