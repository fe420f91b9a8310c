"""Text corpus preprocessing for language model training.

Operators take documents with the columns `doc_id` (an integer) and `text`. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as empty. Text is never truncated.
- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Other columns are ignored, regardless of their names.
- An empty table produces an empty result with the usual schema.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so most
operators do the bulk of their work eagerly.
"""
