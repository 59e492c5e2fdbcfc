"""DataFrame transformations that build the warehouse's staging, silver and gold tables."""
