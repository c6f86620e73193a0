"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and texts are never truncated.
* Null IDs, duplicate IDs and duplicate rows are allowed: each row gets its own result.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Reports drop them, and operators that return documents pass
  them through unchanged.
"""
