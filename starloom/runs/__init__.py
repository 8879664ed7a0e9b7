"""End-to-end pipeline runs, from extract files to the star schema."""
