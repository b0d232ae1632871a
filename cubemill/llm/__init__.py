"""Prepare text for language model training: extract, filter, deduplicate, search and pack.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Every operator processes full
texts, returns an empty result for empty input, and documents how it handles nulls and duplicate
rows. Operators that pass input columns through overwrite any that share a name with an output
column; other extra columns do not affect the result.

The rest of :mod:`cubemill` does not depend on this package.
"""
