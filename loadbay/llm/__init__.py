"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. See
README.md in this directory for an overview and ``plans`` for a usage example of each operator.
"""
