"""Column expressions for row-level transformations of the ad data."""
