SELECT * FROM index_rows WHERE value IS NOT NULL
