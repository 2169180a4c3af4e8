"""Text corpus preparation for language model training: scoring, filtering, deduplication and tokenization.

All operators take documents with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Reports have one row per input row, even if ``doc_id`` is null or duplicated. Empty input yields empty output.
- When ties are broken by the smallest ``doc_id``, nulls sort last.
- Other columns are ignored regardless of name. The ``drop_`` functions pass them through unchanged.
"""
