"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, document operators handle edge cases as follows:

- They read ``doc_id`` and ``text``. Other columns are ignored, or passed through unchanged by filters,
  regardless of their names.
- Null text is treated as an empty string, invalid UTF-8 bytes are decoded as U+FFFD, and text is
  never truncated.
- Every row is treated as a document, including rows with null or duplicate IDs and exact duplicate rows.
- Empty input produces an empty result with the usual output schema.
"""
