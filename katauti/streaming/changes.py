"""Streaming jobs over the change feed of created, altered and deleted vouchers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from katauti.functions.dates import quarter_bucket, utc_date
from katauti.functions.money import debit_sum
from katauti.functions.text import true_condition_names
from katauti.operators.changes import DELETED, IS_VERSIONED
from katauti.schemas import DAYBOOK_CHANGES, MONEY_SUM
from katauti.storage import stage
from katauti.streaming.runtime import StreamJob, deduplicate_stream
from katauti.streaming.tables import UpsertTable

VERSION_KEY = ("voucher_key", "alter_id")


@dataclass
class VoucherVersionStream(StreamJob):
    """Track the latest version and the version count of each changed voucher."""

    @property
    def vouchers(self) -> UpsertTable:
        metric_columns = (
            f"versions bigint, deleted boolean, lines bigint, debited {MONEY_SUM}"
        )
        columns = f"voucher_key bigint, alter_id bigint, {metric_columns}"
        return UpsertTable(self.folder, "voucher_versions", columns, ("voucher_key",))

    def stream(self) -> DataFrame:
        """Return one row per distinct ``line``, plus one marker row per version with a null ``line``."""
        line = struct(
            "seq", "amount", col("last_event").eqNullSafe(DELETED).alias("deleted")
        )
        changes_df = self.read_source(DAYBOOK_CHANGES).where(IS_VERSIONED)
        return deduplicate_stream(
            changes_df.withColumn("line", explode(array(line, lit(None)))),
            [*VERSION_KEY, "line"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.groupBy(*VERSION_KEY).agg(
            count_if(isnull("line")).alias("versions"),
            bool_or("line.deleted").alias("deleted"),
            count("line").alias("lines"),
            debit_sum(col("line.amount")).alias("debited"),
        )
        incoming_df = stage(incoming_df, "versions", self.spark)
        versions_df = (
            incoming_df.unionByName(self.vouchers.rows_for(incoming_df, batch_id))
            .groupBy(*VERSION_KEY)
            .agg(
                bool_or("deleted").alias("deleted"),
                *(F.sum(c).alias(c) for c in ("versions", "lines", "debited")),
            )
        )
        latest_version = F.max(struct("alter_id", "deleted", "lines", "debited")).alias(
            "newest"
        )
        vouchers_df = versions_df.groupBy("voucher_key").agg(
            F.sum("versions").alias("versions"), latest_version
        )
        zero_if_deleted = {
            name: expr(f"if(deleted, 0, {name})") for name in ("lines", "debited")
        }
        self.vouchers.upsert(
            vouchers_df.select("voucher_key", "versions", "newest.*").withColumns(
                zero_if_deleted
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.vouchers.read()


@dataclass
class BackdatedChangeStream(StreamJob):
    """Count backdated voucher versions per update date and closed quarter. These may require a corrected return."""

    @property
    def counts(self) -> UpsertTable:
        columns = "updated_date date, quarter date, versions bigint, deletions bigint, late_versions bigint"
        return UpsertTable(
            self.folder, "backdated_changes", columns, ("updated_date", "quarter")
        )

    def stream(self) -> DataFrame:
        """Return one deduplicated row per version for each metric it counts toward."""
        metric_conditions = {
            "versions": lit(True),
            "deletions": col("last_event") == DELETED,
            "late_versions": datediff(utc_date("fetched_at"), "updated_date") > 1,
        }
        backdated_df = (
            self.read_source(DAYBOOK_CHANGES)
            .where(IS_VERSIONED)
            .withColumn("quarter", quarter_bucket("voucher_date"))
            .where(quarter_bucket("updated_date") > col("quarter"))
            .withColumn("counted_in", explode(true_condition_names(metric_conditions)))
        )
        return deduplicate_stream(
            backdated_df, [*self.counts.keys, *VERSION_KEY, "counted_in"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        indicators = (
            f"int(counted_in = '{metric}') AS {metric}"
            for metric in ("versions", "deletions", "late_versions")
        )
        self.counts.upsert(
            self.counts.plus(
                batch_df.selectExpr(*self.counts.keys, *indicators), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()
