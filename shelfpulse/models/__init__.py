"""Machine learning models for ranks, prices and reviews, evaluated on held-out data."""
