"""Preparation of training text: extraction, cleaning, deduplication, scoring and mixing of documents.

Each module holds one operator with an interface of its own, and a job of ``(spark, folder)`` that
applies it to a whole table of the folder. Nothing outside this subpackage imports it.
"""
