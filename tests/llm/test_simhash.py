import re
import string

import pytest
import xxhash

from flowyard.llm.components import connected_components
from flowyard.llm.simhash import near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


def fingerprint(text, k=3):
    lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), seed=42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    """The smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def near_copies(texts):
    return [t.replace(" ", "  ", 1) for t in texts] + [" ".join(t.split()[:-1]) for t in texts] + [t + " more" for t in texts]


def test_groups_match_brute_force(spark):
    base = invented_texts(60, words=400)
    texts = base + near_copies(base[:30]) + base[:5] * 8 + ODD_TEXTS
    marks = [fingerprint(t) for t in texts]
    low = groups(range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3])
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert [got[i].component_id for i in range(len(texts))] == [low[i] for i in range(len(texts))]
    assert len(set(low.values())) < len(texts) - 30


@pytest.mark.parametrize("tile_rows", [1, 7, 1000])
def test_links_connect_all_pairs_within_the_radius(spark, tile_rows):
    from flowyard.llm.simhash import fingerprint_links
    marks = sorted({(x * 0x9E3779B97F4A7C15 % 2**64) ^ (1 << a) ^ (1 << b) for x in range(12) for a in range(0, 64, 9) for b in range(0, 64, 11)})
    signed = [m - 2**64 if m >> 63 else m for m in marks]
    links = fingerprint_links(spark.createDataFrame([(m,) for m in signed], "bits long"), 3, tile_rows).collect()
    want = groups(signed, [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3])
    assert groups(signed, [(r.a, r.b) for r in links]) == want
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 64 for r in links) and len(links) < len(marks) * 40


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "zz")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(rows).collect()) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
