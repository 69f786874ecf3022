"""Small NumPy helpers that run inside Spark tasks, on one image or one mini-batch at a time."""
