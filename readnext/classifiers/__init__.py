"""Event strength classifiers, trained in passes over distributed training data."""
