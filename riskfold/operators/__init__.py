"""DataFrame transformations: features, duplicates, preprocessing, splits and metrics."""
