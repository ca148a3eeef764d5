"""Prepare text corpora for language-model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in
the library depends on this subpackage.
"""
