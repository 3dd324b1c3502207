"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
name. Null text is treated as an empty string, and documents are always processed in full.
"""
