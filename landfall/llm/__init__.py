"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and tokenisation.

Operators expect ``doc_id`` and ``text`` columns for documents, and ``vec_id`` and ``embedding`` for vectors. Words are
delimited by ASCII whitespace. Columns added by an operator overwrite input columns of the same name; all other
columns pass through. Nothing else in the library depends on this package.
"""
