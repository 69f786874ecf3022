"""Synthetic test data builders and naive reference implementations of the library's computations."""
