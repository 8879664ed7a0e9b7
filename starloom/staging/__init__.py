"""The staging layer: parse extract files into typed, deduplicated sales."""
