"""Helpers for building small synthetic test corpora."""

import random
import re

SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne su ra ti vo pe du gé zü ban tor lis mek".split()
MAX_LONG = 2**63 - 1


class TextGenerator(random.Random):
    def words(self, count):
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def sentences(self, count):
        return " ".join(
            self.text(self.randint(6, 14)).capitalize() + "." for _ in range(count)
        )

    def edited(self, text, num_edits):
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for position in self.sample(range(len(words)), num_edits):
            words[position] = "".join(self.words(2))
        return " ".join(words)


def make_edge_case_rows(gen, first_id=9000):
    """Return rows covering nulls, blanks, a duplicate row, one ID with two texts, and a long text with a long word."""
    duplicate_text = gen.sentences(8)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ÉÉ 日本語 \x00 𝒳",
        duplicate_text,
        gen.text(60_000) + " " + "x" * 3000,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (first_id + 5, gen.sentences(7)),
        (None, duplicate_text),
        (None, None),
        (-first_id, "one"),
    ]


def order_of(doc_id):
    return MAX_LONG if doc_id is None else doc_id


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return (text or "").encode().lower().decode()


def make_df(spark, rows, num_partitions=3):
    """Create a DataFrame with a row index column ``at``, which :func:`collect_in_order` uses to restore input order."""
    return spark.createDataFrame(
        [(*row, i) for i, row in enumerate(rows)], f"{SCHEMA}, at int"
    ).coalesce(num_partitions)


def collect_in_order(df):
    return sorted(df.collect(), key=lambda row: row.at)


def connected_component_ids(num_nodes, edges):
    """Return, for each node, the smallest node ID in its connected component."""
    component_ids = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
