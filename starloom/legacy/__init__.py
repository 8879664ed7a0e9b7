"""The legacy normalised model, loaded from the same staging tables for existing consumers."""
