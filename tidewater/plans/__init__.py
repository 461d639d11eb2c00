"""The jobs: each a function of ``(spark, data_dir, **params)`` returning a DataFrame.

- ``transactions``: raw transaction files (parse, filter, summarise, subtract, enrich).
- ``sales``: the source transaction table (hourly totals, dedup, sketches, top customers).
- ``imports``: database-to-lake imports, incremental loads, merges and exports.
- ``customers``: reports over the customer tables.
- ``staff``: HR reports.
- ``feeds``: the insurance feed load and its line tools.
"""
