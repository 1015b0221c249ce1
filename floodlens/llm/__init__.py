"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a thin job of
(spark, data_dir) that applies it to the tables of a data folder. Nothing else
in the library imports this package.
"""
