"""Models trained on the curated tables."""
