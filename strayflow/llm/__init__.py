"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Nothing else in the library depends on this package. Document operators read the ``doc_id`` and ``text`` columns;
see :mod:`strayflow.llm.corpus` for their shared handling of null ids, duplicate rows and extra columns.
"""
