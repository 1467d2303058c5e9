"""Operators that prepare a text corpus for training language models. The rest of the library doesn't depend on them.

The input is a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- IDs may be null or duplicated. Documents are identified by the composite key (`doc_id`, `text_hash`).
- Reports have one row per input row, so duplicate rows are preserved and empty input produces empty output.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
"""
