"""Streaming ingestion of export bundles as they land."""
