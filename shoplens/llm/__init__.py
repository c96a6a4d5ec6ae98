"""Preparing text corpora for language-model training, on Spark.

Every operator takes a table of documents (``doc_id``, ``text`` and any other
columns) and reads whole texts. A null text counts as empty.
"""
