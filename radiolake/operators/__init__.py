"""Reusable DataFrame transformations.

Operators that accept ``by`` group on those columns and process each group independently.
"""
