import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowyard.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, invented_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity and bins[k] not in bins[:k]:
                bins[k] += items[i]
                place(i + 1, bins)
                bins[k] -= items[i]
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


@pytest.mark.parametrize("part", [1, 2, 4])
def test_plans_hold_every_item_in_the_fewest_bins(part):
    rng = random.Random(4)
    known = [(36, [15, 9, 3, 1, 1]), (22, [10, 4, 3, 3, 2])]
    for k in range(500):
        capacity = rng.choice([10, 20, 36, 50])
        items = [rng.randint(1, capacity // part) for _ in range(rng.randint(0, 11))]
        capacity, items = known[k] if k < len(known) else (capacity, items)
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        plan = packing.plan_bins(counts, capacity, effort=10**7)
        held = np.zeros(capacity + 1, int)
        for lengths, times in plan:
            assert sum(lengths) <= capacity
            np.add.at(held, list(lengths), times)
        assert held.tolist() == counts.tolist()
        assert sum(times for _, times in plan) == fewest_bins(items, capacity)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_documents_hold_all_token_ids(spark, capacity):
    texts = ODD_TEXTS + invented_texts(150) + ["same text"] * 70
    pieces = packing.token_pieces(documents(spark, texts), VOCABULARY, capacity)
    packed = packing.pack(pieces, capacity, ["doc_id", "piece"])
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    coder, found, bins = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.piece == 0 or r.length == capacity
        assert (r.start, r.length) == (len(found[r.doc_id]), len(ids))
        found[r.doc_id] += ids
        bins[r.sequence_id].append((r.offset, ids))
    assert found == {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    total = sum(map(len, found.values()))
    assert -(-total // capacity) <= len(bins) <= 1.02 * total / capacity + 2
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    for k, parts in bins.items():
        assert joined[k] == [i for at, ids in sorted(parts) for i in ids] and len(joined[k]) <= capacity
        assert all(at == sum(len(x) for a, x in parts if a < at) for at, _ in parts)


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(documents(spark, []), VOCABULARY, 8), 8, ["doc_id"]).count() == 0
