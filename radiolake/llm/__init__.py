"""Prepare training data from a text corpus: scanning, filtering, deduplication, mixing, sharding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Other columns
may have any name; operators that pass them through overwrite any that share a name with an output
column. Texts are never truncated, and empty input produces empty output.
"""
