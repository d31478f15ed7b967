"""The star schema: staging, dimensions, the sales fact and its daily summary."""
