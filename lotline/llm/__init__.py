"""Operators that prepare text for language model training: filtering, deduplication, tokenization and packing.

Documents are read from the ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing columns of
the same name and pass all others through.
"""

from lotline.runtime import register_modules_by_value

register_modules_by_value(__name__)
