"""Classifiers backed by language model replies, either requested live or read from a log."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    isnotnull,
    max_by,
    sort_array,
    struct,
    when,
)

from katauti import storage
from katauti.classify import chat
from katauti.classify.cache import NAMES_PER_CALL, assign_batches
from katauti.functions.sections import fill_blank_section
from katauti.functions.text import ledger_key, strip
from katauti.operators.joins import semi_join, lacking_key
from katauti.schemas import CLASSIFIER_REPLIES
from katauti.sources.tables import empty_table

cloudpickle.register_pickle_by_value(chat)

logger = logging.getLogger(__name__)

CLASSIFIER_CONF_PREFIX = "spark.katauti.classifier"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Return one row per batch and requested key, with a ``status`` of ``answered``, ``unanswered`` or ``failed``.

    Names are matched by ledger key because the model may change their spelling. Unrequested names are ignored.
    """
    # Mark the UDF nondeterministic so the optimizer does not re-parse the replies for each reference to its result.
    parse_udf = arrow_udf(
        chat.members_of_replies, "array<struct<name: string, value: string>>"
    ).asNondeterministic()
    requested_sql = "transform(asked, name -> (name AS name, isnull(members) AS failed, NULL AS pos, NULL AS value))"
    returned_sql = "transform(members, (m, pos) -> (m.name AS name, NULL AS failed, pos AS pos, m.value AS value))"
    results_by_key = (
        replies.select("batch_id", "asked", parse_udf(strip("reply")).alias("members"))
        .selectExpr(
            "batch_id",
            f"inline(concat({requested_sql}, coalesce({returned_sql}, array())))",
        )
        .groupBy("batch_id", ledger_key("name").alias("ledger_key"))
        .agg(
            F.max("failed").alias("failed"),
            F.max("pos").alias("pos"),
            max_by("value", "pos").alias("value"),
        )
    )
    is_answered = isnotnull("pos")
    return results_by_key.where("failed IS NOT NULL AND ledger_key IS NOT NULL").select(
        "batch_id",
        "ledger_key",
        when(col("failed"), "failed")
        .when(is_answered, "answered")
        .otherwise("unanswered")
        .alias("status"),
        when(is_answered, fill_blank_section(col("value"))).alias("section"),
    )


def find_failed_batches(parsed_replies: DataFrame) -> DataFrame:
    """Return the batches with a missing or unparseable reply, and the number of ledgers each left unclassified."""
    return (
        parsed_replies.where("status = 'failed'")
        .groupBy("batch_id")
        .agg(count("*").alias("ledgers"))
    )


def get_latest_answers(replies: DataFrame) -> DataFrame:
    answered = parse_replies(replies).where("status = 'answered'")
    return answered.groupBy("ledger_key").agg(
        max_by("section", "batch_id").alias("section")
    )


@dataclass(frozen=True)
class LoggedReplies:
    """Classifier that looks up sections in a log of previous model replies."""

    replies: DataFrame

    def __call__(self, uncached: DataFrame) -> DataFrame:
        return semi_join(get_latest_answers(self.replies), uncached, ["ledger_key"])


@dataclass(frozen=True)
class HostedModel:
    """Classifier that sends small batches of names to a hosted model, within the service's rate limit.

    Requests are sent in chunks of ``calls_per_wave``, and each chunk is appended to the log before the next starts.
    Names already answered in the log are never resent, so an interrupted run repeats at most one chunk.

    Attributes:
        ask: Callable that sends one request, for example a :class:`katauti.classify.chat.ChatEndpoint`.
        log_location: Path of the table that logs requests and replies.
        calls_per_minute: Total request rate across all connections.
        connections: Number of tasks that send requests concurrently.
    """

    ask: chat.ChatRequestFn
    log_location: str
    calls_per_minute: float = 3
    connections: int = 4
    names_per_call: int = NAMES_PER_CALL
    calls_per_wave: int = 1_000

    @classmethod
    def from_settings(
        cls, spark: SparkSession, log_location: str
    ) -> "HostedModel | None":
        """Build a classifier from the Spark session config, or return None if no service URL is configured."""
        if not (url := spark.conf.get(f"{CLASSIFIER_CONF_PREFIX}.url", None)):
            return None
        endpoint = chat.ChatEndpoint(
            url,
            *(
                spark.conf.get(f"{CLASSIFIER_CONF_PREFIX}.{key}")
                for key in ("model", "keyVariable")
            ),
        )
        rate_limit = spark.conf.get(f"{CLASSIFIER_CONF_PREFIX}.callsPerMinute", None)
        return cls(endpoint, log_location, float(rate_limit or cls.calls_per_minute))

    def __call__(self, uncached: DataFrame) -> DataFrame:
        reply_log = self.read_log(uncached.sparkSession)
        pending = storage.stage(
            lacking_key(uncached, get_latest_answers(reply_log), ["ledger_key"]),
            "open-names",
        )
        names_col = sort_array(collect_list(struct("first_seq", "ledger")))[
            "ledger"
        ].alias("asked")
        batches = storage.stage(
            assign_batches(pending, self.names_per_call)
            .groupBy("batch_no")
            .agg(names_col),
            "calls",
        )
        max_batch_id = reply_log.agg(F.max("batch_id")).first()[0] or 0
        send_requests = partial(
            chat.make_calls,
            ask=self.ask,
            seconds_apart=60 * self.connections / self.calls_per_minute,
        )
        for offset in range(0, batches.count(), self.calls_per_wave):
            logger.info("Calling the classifier from batch %d on.", offset + 1)
            chunk = batches.where(
                col("batch_no").between(offset + 1, offset + self.calls_per_wave)
            )
            chunk = chunk.selectExpr(
                f"batch_no + {max_batch_id} AS batch_id", "asked"
            ).repartition(self.connections)
            chunk.mapInArrow(send_requests, CLASSIFIER_REPLIES.ddl).write.mode(
                "append"
            ).parquet(self.log_location)
        return LoggedReplies(self.read_log(uncached.sparkSession))(uncached)

    def read_log(self, spark: SparkSession) -> DataFrame:
        if storage.exists(spark, self.log_location):
            return spark.read.schema(CLASSIFIER_REPLIES.ddl).parquet(self.log_location)
        return empty_table(spark, CLASSIFIER_REPLIES.ddl)
