"""Built-in jobs and reports over stored tables: `function(spark, data_dir) -> DataFrame`.

`data_dir` is a directory of Parquet tables or a warehouse, and is never modified. A job that writes
uses its own warehouse under `spark.checkpoint.dir`, initialized from the stored files, and
returns what it wrote there. To modify a persistent warehouse, call the same job from
`rowkeeper.plans` or `rowkeeper.streaming`.

Each module has a matching NAME_sql.py that defines its expected results in DuckDB SQL.
"""
