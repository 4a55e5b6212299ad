"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only its
documented columns. It returns either a narrow result keyed by ``doc_id`` or, for filters, rows with
the input schema, so extra input columns never cause name collisions.
"""
