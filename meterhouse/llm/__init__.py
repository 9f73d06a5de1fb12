"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these rules:

- Null text is treated as an empty string. Texts are never truncated.
- IDs may be duplicated or null. Rows with the same ID but different text are distinct documents, and
  repeated rows are duplicates. Per-document results have one row per input row.
- Other columns are ignored, regardless of their names. Functions that filter or rewrite documents
  pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""
