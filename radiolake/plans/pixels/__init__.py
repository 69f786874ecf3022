"""Image preprocessing and pixel intensity analysis."""
