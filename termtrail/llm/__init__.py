"""Operators that turn a raw corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- null text is treated as empty, and a null ``doc_id`` sorts last;
- extra columns pass through, but are overwritten by output columns of the same name;
- empty input returns an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
