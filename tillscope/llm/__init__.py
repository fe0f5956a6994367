"""Operators that turn a raw text corpus into training data for language models.

Each takes and returns DataFrames. A document is a row with `doc_id` and `text`; words are delimited
by ASCII whitespace (the space and the control characters from tab to carriage return).

These rules apply to all operators; see each docstring for operator-specific details:

- Null text is treated as empty, and text is never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- Only the named input columns are read, so other columns may have any name.
- Row-level operators return one result per row, including duplicate rows and rows with null ids.
- Cross-document operators need unique ids. They drop rows with a null id and treat rows that
  share an id as one document (see `corpus.deduplicate_by_doc_id`).
"""
