"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with a ``text`` column and, where document identity matters, an
integer ``doc_id``. Unless documented otherwise, these conventions apply:

- ``with_*`` returns every input row once, with its original columns plus the result columns. Result
  columns overwrite input columns of the same name; others may have any name and may contain nulls.
- ``drop_*`` filters rows and returns the remaining ones unchanged.
- Null text is treated as empty, and text is never truncated.
- Duplicate rows get identical results, and empty input produces empty output.

Nothing else in the library imports this package.
"""
