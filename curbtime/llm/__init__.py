"""Operators that turn a table of raw documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Text is processed without truncation, and null text is treated as empty.
* An empty input produces an empty result with the usual schema.
* Other columns are ignored or passed through. Output columns overwrite those with the same name.
* Per-document operators return a result for every row, regardless of its id. Cross-document
  operators first apply ``documents.deduplicate_by_id``.

Nothing else in the library depends on this package.
"""
