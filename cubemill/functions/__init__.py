"""Column expressions for numbers, time codes, response bodies, id bitmaps and small arrays."""
