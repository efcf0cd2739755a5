"""Partitioned JDBC reads of the accounting system's voucher lines and ledger master."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct, to_json, xxhash64

from katauti.errors import MissingInputError, SchemaError
from katauti.operators.ordered import with_row_number
from katauti.schemas import DAYBOOK, LEDGER_MASTER, Table
from katauti.storage import stage

# Names of the two views in the accounting system.
SOURCE_VIEWS = {DAYBOOK.name: "A__DayBook", LEDGER_MASTER.name: "Ledger"}

# Database rows are unordered, so row numbers follow these sort keys. The first is also the JDBC partition column.
ORDER_BY_COLUMNS = {
    DAYBOOK.name: ("voucher_key", "line_no"),
    LEDGER_MASTER.name: ("name", "tax_number", "gstin"),
}

FETCH_SIZE = 5_000


@dataclass(frozen=True)
class Database:
    """A JDBC connection to the accounting system.

    Attributes:
        url: The JDBC URL.
        properties: Additional options for Spark's JDBC source, such as ``user``, ``password`` or ``fetchsize``.
        connections: The number of range partitions of a view to fetch in parallel.
        views: The source view for each table name.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    views: Mapping[str, str] = field(default_factory=SOURCE_VIEWS.copy)

    def load(
        self, spark: SparkSession, relation: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Load a view or subquery, using one partition and one connection per predicate."""
        properties = {"fetchsize": str(FETCH_SIZE), **self.properties}
        try:
            return spark.read.jdbc(
                self.url,
                relation,
                predicates=list(predicates) or None,
                properties=properties,
            )
        except (Py4JJavaError, PySparkException) as error:
            raise MissingInputError(
                f"Cannot read {relation} from the accounting database."
            ) from error

    def quote(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def literal(self, spark: SparkSession, value: object) -> str:
        return (
            self._dialect(spark).compileValue(value)
            if isinstance(value, str)
            else str(value)
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def _build_partition_predicates(
    spark: SparkSession, database: Database, table: Table
) -> list[str]:
    """Build range predicates on voucher key or name for similarly sized partitions. Each row matches exactly one."""
    (partition_field,) = (
        column
        for column in table.fields
        if column.name == ORDER_BY_COLUMNS[table.name][0]
    )
    column = database.quote(spark, partition_field.header)
    ntile_query = (
        f"SELECT {column} AS split_value, NTILE({database.connections}) OVER (ORDER BY {column}) AS tile"
        f" FROM {database.views[table.name]} WHERE {column} IS NOT NULL"
    )
    bounds_query = f"(SELECT tile, MIN(split_value) AS lowest FROM ({ntile_query}) tiles GROUP BY tile) starts"
    bounds = [
        database.literal(spark, lower_bound)
        for _, lower_bound in sorted(database.load(spark, bounds_query).collect())[1:]
    ]
    if not bounds:
        return []
    range_predicates = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in pairwise(bounds)
        if low != high
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *range_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def read_database_table(
    spark: SparkSession, database: Database, table: Table
) -> DataFrame:
    """Fetch the daybook or ledger master once, conform it to the declared schema and add row numbers."""
    view, columns = database.views[table.name], table.exported_fields
    source_types = dict(database.load(spark, view).dtypes)
    if missing := [
        column.header for column in columns if column.header not in source_types
    ]:
        raise SchemaError(f"The view {view} lacks the columns {', '.join(missing)}.")
    if any(
        column.name == "voucher_key" and source_types[column.header] == "string"
        for column in columns
    ):
        columns = table.with_text_keys().exported_fields
    raw_df = database.load(
        spark, view, _build_partition_predicates(spark, database, table)
    )
    typed_df = raw_df.selectExpr(
        *(
            f"CAST(`{header}` AS {data_type}) AS {name}"
            for name, data_type, header in columns
        )
    )
    # The row hash breaks ties. The monotonic ID only distinguishes exact duplicates, so its order does not matter.
    tie_breakers = {
        "_content": xxhash64(to_json(struct("*"))),
        "_arrival": monotonically_increasing_id(),
    }
    staged_df = stage(typed_df.withColumns(tie_breakers), table.name)
    return with_row_number(
        staged_df, [*ORDER_BY_COLUMNS[table.name], *tie_breakers], "seq"
    ).selectExpr(*table.columns)
