"""Operators that prepare a text corpus for training language models. The rest of the library does not import them.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns, and:

- processes the full text, treating null as an empty string;
- ignores all other columns, regardless of their names, and returns only its own output columns;
- returns one row per input row, so empty input gives empty output. IDs may be null or duplicated; nulls sort last.
"""
