"""Streaming ingestion of tax returns in Word format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from katauti import storage
from katauti.concurrency import run_concurrently
from katauti.operators.joins import lacking_key
from katauti.operators.returns import (
    read_return_rows,
    select_rejected_rows,
    select_deduction_rows,
)
from katauti.schemas import BOOK, FILES, MONEY, MONEY_SUM
from katauti.sources.files import DOCUMENT, decode_files, is_file_table, list_files
from katauti.streaming.runtime import StreamJob
from katauti.streaming.tables import AppendTable, UpsertTable

ROW_KEY_SCHEMA = "book string, source string, block_no int, row_no int"


@dataclass
class ReturnIntakeStream(StreamJob):
    """Ingest returns and aggregate filed totals per book, month and section.

    The source is a directory of book folders or a ``.parquet`` table of files. Each path is processed once: its
    deductions and rejected rows are stored, and ``files`` records whether it was readable. Spark's file source skips
    empty files and certain file names, so for a directory a rate source is used purely as a trigger, and each
    micro-batch lists the folders to discover new files.
    """

    @property
    def files(self) -> UpsertTable:
        return UpsertTable(
            self.folder,
            "files",
            "path string, book string, status string, cause string",
            ["path"],
        )

    @property
    def deductions(self) -> AppendTable:
        columns = (
            f"{ROW_KEY_SCHEMA}, payment_date date, month date, vendor string, pan string, section string,"
            f" amount_paid {MONEY}, tax {MONEY}, challan_no string, challan_date string"
        )
        return AppendTable(self.folder, "deductions", columns)

    @property
    def rejects(self) -> AppendTable:
        columns = f"{ROW_KEY_SCHEMA}, section string, vendor string, reason string, cells array<string>"
        return AppendTable(self.folder, "rejected_rows", columns)

    @property
    def totals(self) -> UpsertTable:
        metric_columns = f"documents bigint, deductions bigint, amount_filed {MONEY_SUM}, filed {MONEY_SUM}"
        columns = f"book string, month date, section string, {metric_columns}"
        return UpsertTable(
            self.folder, "filed_totals", columns, ("book", "month", "section")
        )

    def stream(self) -> DataFrame:
        if is_file_table(self.source):
            return self.read_source(FILES).withColumn("format", lit(DOCUMENT))
        self.require_source()
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_file_table(self.source):
            batch_df = list_files(self.spark, self.source, DOCUMENT)
        new_files_df = lacking_key(
            batch_df, self.files.rows_for(batch_df.select("path"), batch_id), ["path"]
        )
        repartitioned_df = new_files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        documents = decode_files(repartitioned_df.dropDuplicates(["path"]))
        return_rows_df = storage.stage(
            read_return_rows(documents.return_blocks(), BOOK), "return-rows"
        )
        deductions_df = select_deduction_rows(return_rows_df, BOOK)
        deltas_df = deductions_df.groupBy(*self.totals.keys).agg(
            count_distinct("source").alias("documents"),
            count("*").alias("deductions"),
            F.sum("amount_paid").alias("amount_filed"),
            F.sum("tax").alias("filed"),
        )
        run_concurrently(
            self.spark,
            lambda: self.files.upsert(documents.statuses(), batch_id),
            lambda: self.deductions.append(deductions_df, batch_id),
            lambda: self.rejects.append(
                select_rejected_rows(return_rows_df, BOOK), batch_id
            ),
            lambda: self.totals.upsert(self.totals.plus(deltas_df, batch_id), batch_id),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def unreadable_files(self) -> DataFrame:
        return self.files.read().where("status != 'ok'")
