"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Operators read documents from the columns ``doc_id`` and ``text``, and web pages from ``page_id``,
``url`` and ``html``. All operators follow these conventions, in addition to those in their docstrings:

- Null text is treated as an empty string, and input text is never truncated.
- Reports have one row per input row, so duplicate rows and null ids are preserved.
- Extra columns are ignored by reports and passed through unchanged by filters, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
