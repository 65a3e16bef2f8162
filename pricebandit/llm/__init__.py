"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole tables.  Word-level
work runs vectorised on Arrow batches inside Spark's tasks; grouping, joining and
counting are Spark's.
"""
