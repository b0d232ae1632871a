"""DataFrame transformations that decode, slice, validate and compare cells. None writes a table."""
