"""Tests for the JDBC source. No database is started: Spark temp views simulate one behind a fake JDBC URL."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameReader

from katauti.errors import MissingInputError, SchemaError
from katauti.operators.joins import union_by_name
from katauti.plans.extract import extract_daybook
from katauti.schemas import DAYBOOK, LEDGER_MASTER
from katauti.sources.jdbc import (
    ORDER_BY_COLUMNS,
    SOURCE_VIEWS,
    Database,
    read_database_table,
)
from tests.builders import to_multiset, make_df


@dataclass(frozen=True)
class FakeDatabase(Database):
    conditions: list = field(default_factory=list)

    def load(self, spark, relation, predicates=()):
        self.conditions.extend(predicates)
        queries = [
            f"SELECT * FROM {relation} WHERE {predicate}"
            for predicate in predicates or ["true"]
        ]
        return union_by_name(*(spark.sql(query.replace('"', "`")) for query in queries))


def register_source_view(spark, folder, table, without=()):
    source_df = spark.read.parquet(f"{folder}/{table.name}.parquet").drop("seq")
    view_df = source_df.toDF(*(column.header for column in table.exported_fields)).drop(
        *without
    )
    view_df.createOrReplaceTempView(SOURCE_VIEWS[table.name])
    return view_df


@pytest.mark.parametrize(
    "table", [DAYBOOK, LEDGER_MASTER], ids=lambda table: table.name
)
def test_partitioned_read_fetches_each_row_once_and_assigns_sequence_numbers(
    spark, awkward, table
):
    view_df = register_source_view(spark, awkward, table)
    database = FakeDatabase("jdbc:made-up", connections=4)
    fetched_df = read_database_table(spark, database, table)
    assert len(database.conditions) == 4
    assert to_multiset(fetched_df.drop("seq")) == to_multiset(view_df)

    seq_numbers, sort_keys = zip(
        *fetched_df.select("seq", ORDER_BY_COLUMNS[table.name][0])
        .orderBy("seq")
        .collect(),
        strict=True,
    )
    assert list(seq_numbers) == list(range(1, len(seq_numbers) + 1))
    assert list(sort_keys) == sorted(sort_keys, key=lambda key: (key is not None, key))


def test_partitions_are_balanced_despite_outlier_key(spark, monkeypatch):
    daybook_df = make_df(
        spark, DAYBOOK, [{"voucher_key": key} for key in (1, 2, 3, 4, 5, 10**15, None)]
    ).drop("seq")
    daybook_df.toDF(
        *(column.header for column in DAYBOOK.exported_fields)
    ).createOrReplaceTempView(SOURCE_VIEWS[DAYBOOK.name])
    calls = []

    def fake_jdbc(reader, url, table, predicates, properties):
        calls.append((url, table, predicates, properties))
        return FakeDatabase(url).load(spark, table, predicates or ())

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert (
        read_database_table(
            spark, Database("jdbc:made-up", {"user": "me"}, connections=3), DAYBOOK
        ).count()
        == 7
    )
    expected_predicates = [
        '"$Key" < 3 OR "$Key" IS NULL',
        '"$Key" >= 3 AND "$Key" < 5',
        '"$Key" >= 5',
    ]
    assert calls[-1] == (
        "jdbc:made-up",
        "A__DayBook",
        expected_predicates,
        {"fetchsize": "5000", "user": "me"},
    )


def test_schema_error_names_missing_column(spark, awkward, output):
    register_source_view(spark, awkward, DAYBOOK, without=["$Amount"])
    with pytest.raises(SchemaError, match=r"\$Amount"):
        extract_daybook(spark, FakeDatabase("jdbc:made-up"), output)


def test_unreachable_database_raises_missing_input_error(spark, output):
    with pytest.raises(MissingInputError, match="accounting database"):
        extract_daybook(spark, Database("jdbc:made-up"), output)
