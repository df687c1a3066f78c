"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column and keeps its
work in Spark; tables that cut lineage go below ``spark.checkpoint.dir``.
``jobs`` applies each operator to the ``documents`` or ``pages`` table.
"""
