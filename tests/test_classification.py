"""Tests for the section cache and ledger classifiers, using a fake model, endpoint URL and API key."""

import io
import json
import math
import urllib.request
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from katauti import schemas
from katauti.classify import chat, chain_classifiers, learned
from katauti.classify.keywords import KeywordRules
from katauti.classify.replies import CLASSIFIER_CONF_PREFIX, HostedModel
from katauti.classify.similar import NearestNeighborClassifier
from katauti.plans import results, sections
from katauti.queries import classification
from katauti.sources.inputs import AuditInputs
from tests.builders import to_multiset, make_df
from tests.expected import expected_result
from tests.worked_example import EXPENSE


def make_daybook(spark, ledger_names):
    return make_df(
        spark,
        schemas.DAYBOOK,
        [{"ledger": name, "ledger_group": EXPENSE} for name in ledger_names],
    )


def normalise_section_label(section):
    normalised = section.strip().upper()
    return "NA" if normalised in ("", "NONE", "NULL") else normalised


def test_rerun_retries_only_failed_calls(spark, output):
    def flaky_endpoint(names):
        if "Item 10" in names:
            raise TimeoutError
        return (
            "{not json"
            if "Item 20" in names
            else json.dumps({name.upper(): "194C" for name in [*names, "Stray"]})
        )

    def run_mapping(endpoint):
        model = HostedModel(
            endpoint,
            f"{output}/log",
            calls_per_minute=300,
            connections=1,
            calls_per_wave=2,
        )
        origin_counts = (
            sections.map_sections(spark, inputs, output, model)[results.SECTION_MAP]
            .groupBy("origin")
            .count()
        )
        return (
            dict(origin_counts.collect()),
            model.read_log(spark).orderBy("batch_id").collect(),
        )

    names = [f"Item {number}" for number in range(25)]
    inputs = AuditInputs(
        daybook=make_daybook(spark, [*names, "item 0!"]),
        section_cache=f"{output}/absent",
    )
    origin_counts, calls = run_mapping(flaky_endpoint)
    assert origin_counts == {"classifier": 11, "none": 15}
    assert [call.asked for call in calls] == [names[:10], names[10:20], names[20:]]
    timestamps = sorted(call.received_at for call in calls)
    assert all(
        (later - earlier).total_seconds() > 0.15
        for earlier, later in pairwise(timestamps)
    )

    origin_counts, calls = run_mapping(
        lambda batch: json.dumps(dict.fromkeys(batch, "194J"))
    )
    assert origin_counts == {"cache": 11, "classifier": 15}
    assert [call.asked for call in calls[3:]] == [names[10:20], names[20:]]


def test_cache_update_is_idempotent_and_manual_corrections_take_precedence(
    spark, output
):
    rules = KeywordRules(
        make_df(
            spark, schemas.SECTION_KEYWORDS, [{"keyword": "rent", "section": "194I"}]
        )
    )

    def run_mapping(*cache_entries):
        cache_df = spark.createDataFrame(
            cache_entries, "seq bigint, ledger string, section string"
        )
        inputs = AuditInputs(
            daybook=make_daybook(spark, ["Shop Rent", "Van Rent"]),
            section_cache=cache_df,
        )
        return to_multiset(
            sections.map_sections(spark, inputs, output, rules)[
                results.SECTION_CACHE
            ].drop("ledger")
        )

    existing_entry = (5, "194C", "old", "No", False)
    first_run = run_mapping((5, "Old", "194C"))
    assert first_run == to_multiset(
        [
            existing_entry,
            (6, "194I", "shop rent", "Yes", True),
            (7, "194I", "van rent", "Yes", True),
        ]
    )
    assert run_mapping((5, "Old", "194C")) == first_run
    corrected_run = run_mapping((5, "Old", "194C"), (6, "Van Rent", "194C"))
    assert corrected_run == to_multiset(
        [
            existing_entry,
            (6, "194C", "van rent", "Yes", False),
            (7, "194I", "shop rent", "Yes", True),
        ]
    )


def test_chained_classifiers_receive_only_unclassified_ledgers(spark):
    cached_df = spark.createDataFrame(
        [("big shop rent", "194H")], "ledger_key string, section string"
    )
    rules = KeywordRules(
        make_df(
            spark, schemas.SECTION_KEYWORDS, [{"keyword": "rent", "section": "194I"}]
        )
    )
    uncached_df = spark.createDataFrame(
        [("shop rent",), ("van rent",), ("tea",)], "ledger_key string"
    )
    classified_df = chain_classifiers(NearestNeighborClassifier(cached_df), rules)(
        uncached_df
    )
    assert to_multiset(classified_df) == to_multiset(
        [("shop rent", "194H"), ("van rent", "194I")]
    )


@pytest.mark.parametrize(
    "reply",
    [None, "", "[]", "{} {}", "{'a': 'b'}", '{"a": NaN}', '{"a": 1,}', "[" * 100_000],
)
def test_reply_must_be_a_single_json_object(reply):
    assert chat.reply_members(reply) is None


def test_reply_members_preserve_order_and_accept_only_strings_and_integers():
    members = chat.reply_members(
        '{"a": "x", "a": 192, "b": 192.0, "c": true, "d": {"e": "f"}}'
    )
    assert members == [("a", "x"), ("a", "192"), ("b", None), ("c", None), ("d", None)]


def test_endpoint_sends_ledger_names_and_returns_reply(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_header("Authorization"), timeout) == (
            "Bearer made-up-key",
            60,
        )
        prompt = json.loads(request.data)["messages"][-1]["content"]
        return io.StringIO(json.dumps({"choices": [{"message": {"content": prompt}}]}))

    monkeypatch.setenv("MADE_UP_KEY", "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        chat.ChatEndpoint("https://model.example/chat", "any", "MADE_UP_KEY")(["Rent"])
        == '["Rent"]'
    )


def test_no_requests_are_sent_without_configured_endpoint(spark, worked):
    assert to_multiset(
        classification.classify_ledgers_by_hosted_model(spark, worked)
    ) == to_multiset([("tea", "Tea", 10, 1, None, "not_asked")])


def test_configured_endpoint_is_called(spark, worked):
    # A data: URL returns its own payload for every request, and any set environment variable works as the API key.
    reply = json.dumps({"choices": [{"message": {"content": '{"Tea": "194C"}'}}]})
    settings = {
        "url": f"data:,{reply}",
        "model": "any",
        "keyVariable": "PATH",
        "callsPerMinute": "6000",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"{CLASSIFIER_CONF_PREFIX}.{name}", value)
    assert to_multiset(
        classification.classify_ledgers_by_hosted_model(session, worked)
    ) == to_multiset([("tea", "Tea", 10, 1, "194C", "answered")])


def test_missing_api_key_raises():
    endpoint = chat.ChatEndpoint("https://model.example/chat", "any", "MADE_UP_KEY")
    with pytest.raises(chat.MissingApiKeyError, match="MADE_UP_KEY"):
        list(
            chat.make_calls(
                [pa.record_batch({"batch_id": [1], "asked": [["Rent"]]})], endpoint, 0
            )
        )


def test_learned_model_is_accurate_on_held_out_names(spark, medium, output):
    result = sections.validate_section_model(
        spark, f"{medium}/section_cache.parquet", output
    )
    rows = result[sections.CROSS_VALIDATION].collect()
    fold_sizes = Counter(row.fold for row in rows)
    assert sorted(fold_sizes) == list(range(learned.NUM_FOLDS))
    assert all(0.1 <= size / len(rows) <= 0.3 for size in fold_sizes.values())
    assert result.figures["accuracy"] == pytest.approx(
        sum(row.predicted == row.label for row in rows) / len(rows)
    )
    assert result.figures["accuracy"] >= 0.8


def test_cross_validation_matches_reference_naive_bayes(spark, small):
    rows = classification.cross_validate_ledger_sections(spark, small).collect()
    for row in rows:
        training_rows = [example for example in rows if example.fold != row.fold]
        word_label_counts = Counter(
            (word, example.label)
            for example in training_rows
            for word in set(example.ledger_key.split())
        )
        priors = {
            label: count / len(training_rows)
            for label, count in Counter(
                example.label for example in training_rows
            ).items()
        }
        words = set(row.ledger_key.split())
        scores = {
            label: prior
            * math.prod(
                1 + word_label_counts[word, label] / (learned.SMOOTHING * prior)
                for word in words
            )
            for label, prior in priors.items()
        }
        assert scores[row.predicted] == pytest.approx(max(scores.values()), rel=1e-4)


def test_cross_validation_has_no_label_leakage(spark):
    examples_df = spark.range(60).selectExpr(
        "concat('name', id) AS ledger_key", "concat('label', id) AS label"
    )
    assert all(row.disputed for row in learned.cross_validate(examples_df).collect())


@pytest.mark.parametrize(
    "query", [classification.learn_ledger_sections, classification.map_sections_offline]
)
def test_offline_predictions_mostly_match_logged_model_replies(spark, medium, query):
    _, expected_rows = expected_result("map_ledger_sections", medium)
    logged_labels = {
        key: normalise_section_label(section)
        for _, key, section, origin in expected_rows
        if origin == "classifier"
    }
    offline_labels = {
        row.ledger_key: normalise_section_label(row.section)
        for row in query(spark, medium).collect()
    }
    assert (
        sum(offline_labels[key] == section for key, section in logged_labels.items())
        >= 0.7 * len(logged_labels)
        > 0
    )


def test_unseen_words_predict_majority_label_and_empty_key_predicts_na(spark):
    examples = [("shop rent", "194I"), ("van rent", "194I"), ("audit fees", "194J")]
    model = learned.train(
        spark.createDataFrame(examples, "ledger_key string, label string")
    )
    ledgers_df = spark.createDataFrame([("tea",), ("",)], "ledger_key string")
    predictions = {
        row.ledger_key: row[1:] for row in learned.predict(ledgers_df, model).collect()
    }
    assert predictions == {
        "tea": ("194I", pytest.approx(2 / 3, abs=1e-4)),
        "": ("NA", 0),
    }
    assert {
        row[1:] for row in learned.predict(ledgers_df, model.limit(0)).collect()
    } == {("NA", 0)}

    rules = KeywordRules(
        make_df(
            spark, schemas.SECTION_KEYWORDS, [{"keyword": "freight", "section": "194C"}]
        )
    )
    uncached_df = spark.createDataFrame(
        [("tea",), ("freight",), ("hall rent",)], "ledger_key string"
    )
    classified_df = chain_classifiers(learned.LearnedModel(model), rules)(uncached_df)
    assert to_multiset(classified_df) == to_multiset(
        [("freight", "194C"), ("hall rent", "194I")]
    )
