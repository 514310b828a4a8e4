"""Operators that turn raw documents and web pages into training data for language models.

Operators expect standard column names (``doc_id``, ``text``, ``page_id``, ``url``, ``html``,
``vec_id``, ``embedding``). Other columns are ignored regardless of name, unless an operator
documents that it passes them through. Empty input produces an empty result with the usual schema.
"""
