import pytest
from pyspark.sql.functions import col, lit

from katauti.llm.site_quality import (
    FEATURES,
    QualityClassifier,
    score_quality,
    train_quality_classifier,
    url_host,
    url_path_prefix,
)
from katauti.llm.toxicity import train_toxicity_model
from katauti.llm.training import sample_labelled_docs
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    make_edge_case_rows,
)

# Synthetic insults that the model can only learn from the labels.
INSULTS = ["grawlix", "snarfle", "blorptic", "idiot"]


def make_toxic_text(gen, insults):
    words = gen.words(60) + gen.choices(insults, k=3)
    gen.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    gen = TextGenerator(1)
    rows = [
        (i, make_toxic_text(gen, INSULTS) if i % 4 == 0 else gen.text(60))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 0),
        (77777, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(
        make_df(spark, rows + make_edge_case_rows(gen)), labels, trees=5
    )


def test_unseen_toxic_texts_score_high_even_when_obfuscated(spark, toxicity_model):
    gen = TextGenerator(2)
    toxic = [
        make_toxic_text(gen, insults)
        for insults in [INSULTS] * 20 + [["Gr@wl1x!", "snaaarfle", "i.d.i.o.t"]] * 5
    ]
    clean = [gen.text(60) for _ in range(40)]
    scores = [
        row.score
        for row in collect_in_order(
            toxicity_model.score(make_df(spark, enumerate(toxic + clean)))
        )
    ]
    assert min(scores[: len(toxic)]) >= 0.7 > 0.3 > max(scores[len(toxic) :])


def test_edge_case_scores_depend_only_on_text(spark, toxicity_model):
    rows = make_edge_case_rows(TextGenerator(3))
    scores = {}
    for (_, text), row in zip(
        rows, collect_in_order(toxicity_model.score(make_df(spark, rows))), strict=True
    ):
        assert 0 <= scores.setdefault(text or "", row.score) == row.score <= 1
    assert scores[""] < 0.3


@pytest.mark.parametrize(
    ("labels", "toxic", "good"), [([], 0.0, 0.5), ([(1, 1), (2, 1)], 1.0, 0.75)]
)
def test_scores_are_constant_when_a_label_class_is_missing(spark, labels, toxic, good):
    docs = make_df(spark, [(1, "one"), (2, "two"), (3, None)])
    labels = spark.createDataFrame(labels, "doc_id long, toxic int").withColumn(
        "quality", col("toxic")
    )
    assert {
        row.score for row in train_toxicity_model(docs, labels).score(docs).collect()
    } == {toxic}
    scored_df = score_quality(
        docs, train_quality_classifier(docs, labels), col("doc_id"), lit(None)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([good] * 3)


def test_training_sample_respects_max_rows(spark):
    docs = make_df(spark, [(i % 50, f"text {i}") for i in range(200)])
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(50)], "doc_id long, toxic int"
    )
    assert (
        sample_labelled_docs(docs, labels, "toxic", max_rows=10, seed=0).count() == 10
    )


def test_quality_classifier_generalises_to_unseen_texts(spark):
    gen = TextGenerator(4)
    corruptions = [
        lambda t: t.replace(" ", "### "),
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t * 3,
    ]
    rows = [
        (i, gen.sentences(5) if i % 4 else corruptions[i % 3](gen.sentences(5)))
        for i in range(300)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int"
    )
    docs = make_df(spark, rows + make_edge_case_rows(gen))
    result = collect_in_order(
        score_quality(
            docs, train_quality_classifier(docs, labels), col("doc_id") % 7, lit("")
        )
    )
    assert [row.score > 0.5 for row in result[200:300]] == [
        i % 4 > 0 for i in range(200, 300)
    ]
    assert all(0 < row.score < 1 for row in result)


def test_site_priors_shift_borderline_scores_by_strength_of_evidence(spark):
    classifier = QualityClassifier(
        3.0, tuple(-6.0 * (name == "symbols") for name in FEATURES)
    )
    good, bad, borderline = "aa", "##", "a#"
    pages = {
        "https://www.good.example/news/": [good] * 36 + [bad] * 4,
        "http://tiny.example/news/": [good],
        "http://alone.example/news/": [],
        "http://bad.example/news/": [good] * 4 + [bad] * 36,
        "http://m.mixed.example/blog/": [good] * 18 + [bad] * 2,
        "http://MIXED.example/ads/": [good] * 2 + [bad] * 18,
        "not an address": [good, bad],
    }
    rows = [
        (f"{url}{i}?x=1", text)
        for url, texts in pages.items()
        for i, text in enumerate([borderline, *texts])
    ]
    docs = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, url string, text string",
    )
    scored_df = score_quality(
        docs, classifier, url_host(col("url")), url_path_prefix(col("url"))
    ).orderBy("doc_id")
    good_site, tiny_site, single_page_site, bad_site, blog_path, ads_path, _ = (
        scored_df.where(col("text") == borderline).collect()
    )
    assert good_site.score > tiny_site.score > single_page_site.score > bad_site.score
    assert single_page_site.score == pytest.approx(single_page_site.text_score) == 0.5
    assert blog_path.host_prior == ads_path.host_prior
    assert blog_path.score > 0.6 > 0.4 > ads_path.score
