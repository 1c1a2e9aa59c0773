"""Jobs that train and score linear models."""
