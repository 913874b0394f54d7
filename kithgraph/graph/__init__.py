"""Graph algorithms that require multiple passes over the friendship network."""
