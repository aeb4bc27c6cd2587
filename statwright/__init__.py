"""statwright: turn landed statistical releases into clean, catalogued tables with Spark.

The library works on whole collections at once.  Fetched pages, landed files, raw CSV
lines and decoded workbook cells are rows of DataFrames, and every heuristic of the
loader (period tagging, header detection, grain detection, schema drift, incremental
reloads) is expressed as joins, aggregations and windows over all releases together.

Layout:

- ``functions``  column-expression builders (periods, names, CSV fields, URLs, rules)
- ``sources``    readers that turn landed tables into long-form DataFrames
- ``operators``  per-topic transformations (periods, columns, sheets, discovery, ...)
- ``plans``      end-to-end jobs that write tables: loads, catalog views, purges
- ``streaming``  the Structured Streaming ingest of newly landed files
"""

__version__ = "0.1.0"
