"""Operators that turn a text corpus into training data: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as empty, and text is never truncated.
- Operators that add columns overwrite input columns of the same name and leave all others unchanged.
- Empty input produces an empty result with the usual schema.
"""
