"""Loading, validating and storing the shop tables.

- ``checks``: primary- and foreign-key problems as DataFrames.
- ``store``: a folder of named tables; each write lands in a new folder and is
  published by one small manifest append, so readers see either the old or
  the new table, never a half-written one.
- ``load``: the validated load that replaces the five tables only when every
  key check passes.
- ``csv``: typed CSV ingest and export.
- ``suite``: the batch run of every report, each stored as a table.
"""
