"""Operators that turn web text into training data for language models.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and texts are never truncated, whatever their length.
- Ids may be null or duplicated. Documents are ordered by id, nulls first, and then by a hash of their text.
- Other columns pass through under any name, but are overwritten if an output column has the same name.
- Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
