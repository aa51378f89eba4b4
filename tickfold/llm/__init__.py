"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- A *document* is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty,
  and text is never truncated.
- An operator reads only its documented input columns, so other columns may have any name.
- IDs may be duplicated or null. When choosing one row out of several, null IDs sort last.
- Empty input produces empty output.
- Intermediate results are stored as tables under ``spark.checkpoint.dir`` to survive executor loss.
"""

from tickfold.operators.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
