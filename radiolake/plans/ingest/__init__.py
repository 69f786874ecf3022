"""Ingestion of CSV exports, image files and training runs into typed tables."""
