"""Run one operator on a directory of tables: ``python -m membermix.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from membermix.llm import queries
from membermix.runtime import SESSION_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result. Cluster settings come from ``spark-submit``."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(prog="membermix.llm", description=queries.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="folder of the tables as Parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(parser.prog)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
