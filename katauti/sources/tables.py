"""Read Parquet inputs and validate them against their declared schemas."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from katauti.errors import MissingInputError, SchemaError
from katauti.schemas import Table


def conform_schema(
    df: DataFrame, table: Table, *, scope: Sequence[str] = (), complete: bool = False
) -> DataFrame:
    """Select any ``scope`` columns followed by the table's columns, cast to their declared types.

    Missing optional columns are filled with nulls, unless ``complete`` makes every column required.
    String voucher keys remain strings.
    """
    dtypes = dict(df.dtypes)
    if dtypes.get("voucher_key") == "string":
        table = table.with_text_keys()
    missing = [
        name
        for name in (*scope, *(table.columns if complete else table.needed))
        if name not in dtypes
    ]
    if missing:
        raise SchemaError(
            f"The {table.name} table lacks the columns {', '.join(missing)}."
        )
    if not scope and df.dtypes == [(field.name, field.type) for field in table.fields]:
        return df
    return df.selectExpr(
        *scope,
        *(
            f"CAST({name if name in dtypes else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type, _ in table.fields
        ),
    )


def check_schema(df: DataFrame, table: Table) -> None:
    """Raise ``SchemaError`` unless every declared column is present with exactly its declared type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{name} is {dtypes.get(name, 'missing')} but should be {data_type}"
        for name, data_type, _ in table.fields
        if dtypes.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"In the {table.name} table, {'; '.join(mismatches)}.")


def read_parquet(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"There is no {table_name} table at {location}."
            ) from error
        raise


def read_table(
    spark: SparkSession, table: Table, location: str, scope: Sequence[str] = ()
) -> DataFrame:
    return conform_schema(read_parquet(spark, location, table.name), table, scope=scope)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimiser it is empty so that it can be pruned from joins."""
    return spark.createDataFrame([], schema).limit(0)
