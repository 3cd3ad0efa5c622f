"""Entry points that a scheduler runs against a warehouse."""
