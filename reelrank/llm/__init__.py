"""Corpus preparation for language-model training data.

One module per operator; each offers the operator on DataFrames and a job of
(spark, base) that applies it to the tables under ``base``. Nothing else in the
library imports this subpackage.
"""
