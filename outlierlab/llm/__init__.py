"""Preparing text, web pages and embeddings as training data for language models.

Each module holds one operator with its own general interface; ``queries`` applies them
to the tables ``documents``, ``pages`` and ``embeddings``.
"""
