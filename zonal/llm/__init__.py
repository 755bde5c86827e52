"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface, and a
function ``(spark, folder) -> DataFrame`` that applies it to the tables of a
folder: scoring, filtering, deduplication, decontamination, personal data,
tokenising, sharding and vector search.
"""
