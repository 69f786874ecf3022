"""Readers and writers: archive tables, CSV exports, image files, models and job outputs."""
