import math
import random
import re
from collections import Counter

import pytest

from flowyard.llm.ranked_search import best_documents
from tests.llm.rows import ODD_TEXTS, documents, invented_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _brute_force(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    texts, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * texts // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k", [3, 20])
def test_ranks_match_a_plain_count_of_all_documents(spark, k):
    rng = random.Random(k)
    copy = "Äpfel and 3 Pears, pears and PEARS"
    texts = ODD_TEXTS + invented_texts(400, words=40) + [copy] * 60 + [f"{copy} {i % 3} pears" for i in range(60)]
    rng.shuffle(texts)
    items = [(i, t) for i, t in enumerate(invented_texts(30, seed=1, words=40)[::2] + ["pears of äpfel", "a a word", "", None, "nowhere", "word", copy])]
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string").selectExpr("*", "1 as score", "2 as rank")
    found = sorted(map(tuple, best_documents(documents(spark, texts), asked, k=k).collect()))
    assert found == sorted(_brute_force(list(enumerate(texts)), items, k))


def test_empty_tables_and_missing_ids(spark):
    docs, asked = documents(spark, ["a b", "a b", None]), spark.createDataFrame([(None, "a")], "item_id long, text string")
    nameless = docs.selectExpr("cast(null as long) doc_id", "text").union(docs.select("doc_id", "text"))
    rows = best_documents(nameless, asked).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(rows, key=lambda r: r["rank"])] == [(None, 1, 0), (None, 2, 1), (None, 3, None), (None, 4, None)]
    assert best_documents(docs.limit(0), asked).count() == 0
    assert best_documents(docs, asked.limit(0)).count() == 0
