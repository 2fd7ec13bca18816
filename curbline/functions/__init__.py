"""Column expressions for calendar features, geospatial data, text parsing and trip measures."""
