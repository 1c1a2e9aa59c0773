"""Jobs that train and score k-means models."""
