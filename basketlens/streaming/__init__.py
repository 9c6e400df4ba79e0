"""Structured Streaming ingestion of purchase lines and the tables it maintains."""
