"""Text corpus preparation for language model training: filtering, deduplication, formatting and tokenization.

See README.md in this directory for the operators. They share these conventions:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Operators that add columns preserve all rows and all other columns. An input column with the same name as an
  added column is overwritten.
- Rows with the same `doc_id` and `text` are treated as one document, and each gets that document's result.
  A null `doc_id` sorts last.
"""
