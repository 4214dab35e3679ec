"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages:
extraction, filtering, duplicate search, removal of benchmark passages and
of personal data, sharding and packing. ``queries`` applies them to a folder
of tables with production settings.
"""
