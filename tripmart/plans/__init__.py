"""Named queries: functions of ``(spark, data_dir)`` that run one job or report on a data folder.

Jobs write to a fresh scratch folder, so queries are safe to rerun. To persist a warehouse, call
the job directly with your own store.

``sql/<name>.sql`` defines a query's expected result as DuckDB SQL over the raw tables. The tests
compare each query with its reference SQL.
"""
