"""Operators that turn a web corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
Every operator selects its input columns first, so extra columns cannot cause name collisions.
"""
