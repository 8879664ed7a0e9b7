"""Readers and writers for CSV deliveries, Parquet exports, warehouse tables and the run log."""
