"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any table, and
the job that applies it to a stored corpus. The rest of the library does not
depend on this package.
"""
