"""tidewater: a PySpark toolkit for loading a retail data lake and reporting on it.

The package is organised by role:

- ``sources``: readers for lake tables, raw text files and relational databases,
  including split (parallel) and incremental imports.
- ``sinks``: writers for delimited text, compressed archives, hourly partitions,
  versioned tables and database exports.
- ``functions``: column-to-column helpers (trimming, field access, record parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (filters, joins, aggregates,
  ranking, set operations, sampling, text-line operators, hierarchies).
- ``plans``: the jobs a data team runs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the feed load and the reports.
"""

__version__ = "0.1.0"
