"""Text operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, followed by the query that runs
it over the ``documents`` or ``conversations`` table of a folder. ``text`` holds the numpy view of
Arrow text columns that the operators share. Nothing outside this package imports it.
"""
