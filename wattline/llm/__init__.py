"""Operators that prepare a text corpus for training language models.

Nothing else in Wattline imports this package. Its operators follow these conventions:

- Documents are rows with `doc_id` and `text` columns. The full text is always processed.
- Operators that add columns overwrite any with the same name and pass the rest through.
- Documents are prioritized by `doc_id` ascending, nulls last. A hash of the text breaks ties, so
  results do not depend on row order or partitioning.
- Reused intermediate results are materialized to shared storage, so they survive executor loss.
"""
