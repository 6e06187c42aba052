"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators read the ``doc_id`` and ``text`` columns, and some also read ``lang`` or ``source``.
Other columns never affect the result. An input column with the same name as an output column is overwritten.
"""
