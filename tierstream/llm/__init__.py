"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
