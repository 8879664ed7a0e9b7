"""Extract and table definitions: columns, keys, foreign keys and default members."""
