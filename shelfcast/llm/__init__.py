"""Operators that prepare a text corpus for training language models.

All operators read ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``) and share the same
conventions: null text is treated as empty, texts are never truncated, and empty input produces
empty output. Nothing else in the library imports this package.
"""
