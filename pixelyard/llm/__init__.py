"""Text corpus preparation for language-model training: extract, filter, deduplicate, tokenize and shard.

Operators take a DataFrame with ``doc_id`` and ``text``. They read only the columns they reference explicitly, so
other columns can have any name. Nothing else in the library depends on this package.
"""
