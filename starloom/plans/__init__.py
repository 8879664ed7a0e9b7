"""Load step types (insert, merge, SCD type 2) and the plans that orchestrate them."""
