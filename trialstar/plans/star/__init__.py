"""The star schema: staging, seven dimensions, the fact table and four bridge tables."""
