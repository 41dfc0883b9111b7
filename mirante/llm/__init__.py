"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Documents have a bigint ``doc_id`` and a ``text``; web pages have ``page_id``, ``url`` and ``html``; embeddings have
``vec_id``, ``label`` and ``embedding``. Reporting operators read only those columns and filtering operators pass all
columns through unchanged, so extra columns may have any name. Empty input produces an empty result.
"""
