"""Text preprocessing operators for language model training. No other part of the library depends on them.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- other columns never affect the result, and an input column with the same name as an output column is overwritten.
"""
