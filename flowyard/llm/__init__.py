"""Operators that turn a crawled text corpus into training data for language models.

Each module holds one operator as plain functions over DataFrames; ``queries``
applies them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
