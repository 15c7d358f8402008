"""Text preprocessing for language models: scoring, deduplicating, mixing and tokenizing documents.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``.
"""

from poolscope.runtime import ship_with_udfs

ship_with_udfs(__name__)
