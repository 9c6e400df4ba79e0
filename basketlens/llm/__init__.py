"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface and the job that runs it
over a folder of tables.  Nothing else in the package imports this subpackage.
"""
