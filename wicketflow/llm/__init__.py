"""Text corpus preprocessing for language model training.

The operators take and return DataFrames, and ``queries`` applies each to a folder of tables.
Nothing else in wicketflow depends on this package.

All operators follow the same conventions:

- A *word* is a sequence of characters other than spaces, tabs, line breaks and page breaks. Null
  text is treated as an empty string, and text is never truncated.
- ``doc_id`` is passed through and used as a tiebreaker. It may be null or duplicated: every row is
  treated as a separate document.
- Extra columns are ignored or passed through. Output columns overwrite those of the same name.
- Empty input produces an empty result with the usual schema.
- The input may be scanned more than once, so it should be a table or a deterministic query on one.
- Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor only
  reruns its active tasks. Operators therefore do most of their work eagerly, when called.
"""
