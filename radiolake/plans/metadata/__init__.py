"""Cleaning and exploratory analysis of the metadata lists."""
