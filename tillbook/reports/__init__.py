"""Business reports over the sales table."""
