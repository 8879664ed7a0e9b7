"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenise it.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. The following
rules apply to all operators, in addition to those in their own docstrings:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Reports have one row per input row, even when ids are null or duplicated.
- Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
- Where order matters, documents are sorted by ascending id with nulls last. Different texts with
  the same id are sorted by their hash.
- The input may be evaluated more than once, so it must be deterministic.
"""
