"""Preparation of text corpora for language-model training.

Each module holds one operator: a ``DataFrame -> DataFrame`` function over a
table of texts, and next to it a runner ``(spark, folder)`` that applies it to
the ``documents`` table of a folder.
"""
