"""Evaluation of training runs from their logged predictions and training history."""
