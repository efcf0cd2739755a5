"""Compute a query's expected result by running its SQL statement in DuckDB."""

from pathlib import Path

import duckdb

from katauti.queries import sql
from tests.builders import to_multiset


def expected_result(name, folder=None, **tables):
    """Return the columns and rows of the named query over the Parquet files in ``folder`` and any Arrow ``tables``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet") if folder else ():
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for table_name, arrow_table in tables.items():
            connection.register(table_name, arrow_table)
        result = connection.sql(sql.build_statement(name))
        return result.columns, to_multiset(result.fetchall())


def actual_result(df):
    return df.columns, to_multiset(df)
