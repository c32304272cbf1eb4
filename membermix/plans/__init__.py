"""End-to-end jobs and reports, each taking a SparkSession and a directory of source tables.

Keyword arguments set the dates; their defaults are in `membermix.plans.period`. Plans that write
tables put them under `out`, which defaults to a new directory in the cluster's shared storage.

Each module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL, which are
not optimized for scale. The tests compare each plan's output with its reference query.
"""
