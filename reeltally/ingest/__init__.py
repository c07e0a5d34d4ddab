"""Ingestion of delivered files into typed tables, and incremental updates to those tables."""
