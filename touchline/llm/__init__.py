"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and archiving.

Documents are DataFrames with a ``text`` column and, where an identifier is needed, an integer ``doc_id``. Words are
delimited by ASCII whitespace. Operators that add columns overwrite any input column with the same name and preserve
all others, regardless of their names. Character-level operators replace invalid UTF-8 bytes with U+FFFD.
"""
