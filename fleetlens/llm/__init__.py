"""Preparing text for language-model training: deduplication, filtering, encoding, search.

Every module holds one operation as functions from DataFrame to DataFrame; ``queries``
applies them to stored tables. Nothing outside this package imports it.
"""
