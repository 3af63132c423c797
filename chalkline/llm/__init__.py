"""Corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies them to a data directory. All operators
follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row is a separate document, even if its ``doc_id`` is null or duplicated.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.

The rest of Chalkline does not depend on this package.
"""
