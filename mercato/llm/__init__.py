"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and one thin query of
(spark, folder) that applies it to a whole table and digests its output. Nothing
outside this subpackage imports it.
"""
