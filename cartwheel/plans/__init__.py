"""Business analyses over the shop tables.

Every function takes a :class:`cartwheel.Shop` (plus parameters with their
usual defaults) and returns a lazy DataFrame; nothing runs until the caller
acts on it. Rows are counted as stored: re-sent rows count again, values are
grouped exactly as written (case and spaces matter) and null is a group of its
own. Joins pair every matching row, so a key stored twice pairs twice.

Each analysis has a DuckDB statement beside it (a ``*_SQL`` constant) that
states the same result over tables registered under their names; the tests
compare the two.
"""
