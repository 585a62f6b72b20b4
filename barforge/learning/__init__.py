"""Machine learning models for bar data, and sampling of their training data."""
