"""Training set preparation and classifier fitting."""
