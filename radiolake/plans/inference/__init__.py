"""Jobs that run inference with a saved model and publish its verdicts."""
