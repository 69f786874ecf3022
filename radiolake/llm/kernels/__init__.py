"""NumPy helpers that run inside tasks, on a bounded batch of texts or fingerprints."""
