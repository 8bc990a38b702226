"""Operators that prepare text corpora for training language models.

Documents have a ``doc_id`` and a ``text``; web pages have a ``page_id``, a ``url`` and ``html``.
Each operator documents its own edge cases, and all follow these rules:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Ids may be null or duplicated. Every row gets its own result, based on its own text.
- Empty input produces empty output.
- Extra columns never affect the result. Added columns overwrite columns of the same name.

Nothing else in the library imports this package.
"""
