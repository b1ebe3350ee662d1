"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and handle
edge cases consistently:

- Null text is treated as an empty string.
- Null ids sort last.
- Rows are identified by the composite key (id, text). Rows with the same key get the same result,
  and rows that share only an id are distinct documents of equal rank.
- Operators that return documents preserve extra columns, but their output columns overwrite any
  with the same name. Operators that return a report ignore extra columns.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
