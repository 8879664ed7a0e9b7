"""The star schema: dimension and fact tables published from the core layer for reporting."""
