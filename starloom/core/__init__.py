"""Core layer: normalise staged sales into entities with surrogate keys."""
