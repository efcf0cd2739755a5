from collections import defaultdict

import pyarrow as pa

from katauti.llm.documents import select_keyed_text
from katauti.llm.first_holders import find_packed_hits, unpack_hits
from tests.llm.corpus import TextGenerator, make_df


def test_rare_and_skewed_seeds_match_their_first_occurrence(spark):
    def parse_seeds(docs):
        tokens = (
            (doc, word, int(seed))
            for doc in docs.to_pylist()
            for word, seed in enumerate(doc["text"].split())
        )
        records = [
            {"seed": seed, "id": doc["id"], "variant": doc["variant"], "word": word}
            for doc, word, seed in tokens
        ]
        return pa.RecordBatch.from_pylist(records)

    gen = TextGenerator(1)
    occurrences = defaultdict(list)
    rows = [
        (i, " ".join(str(int(gen.paretovariate(0.5))) for _ in range(30)))
        for i in range(45, -45, -1)
    ]
    for doc_id, text in sorted(rows):
        for word, seed in enumerate(text.split()):
            occurrences[seed].append((doc_id, word))
    hits = unpack_hits(
        find_packed_hits(
            select_keyed_text(make_df(spark, rows)), parse_seeds, 2700, 4
        ).toArrow()
    )
    actual = {
        (hit["id"], hit["word"], hit["source_id"], hit["source_word"])
        for hit in hits.to_pylist()
    }
    assert actual == {
        (*later, *first)
        for first, *rest in occurrences.values()
        for later in rest
        if later[0] > first[0]
    }
