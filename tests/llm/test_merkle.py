import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from flowyard.llm.queries import checked_manifest
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root over ``nodes``, and for each node its steps up to it."""
    steps, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 3 * 3
            steps[k].append((level[first:i], level[i + 1:first + 3]))
        level = [_hash(*level[i:i + 3]) for i in range(0, len(level), 3)]
        at = [i // 3 for i in at]
    return level[0], steps


def _brute_force(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text))):
        groups.setdefault(r.source, []).append(r)
    trees = [_tree([_leaf(r, r.text) for r in g]) for g in groups.values()]
    root, above = _tree([t[0] for t in trees])
    for group, (subroot, steps), upper in zip(groups.values(), trees, above):
        for r, path in zip(group, steps):
            path = path + upper
            touched = r.doc_id is not None and crc32(str(r.doc_id).encode()) % 2 == 0 and r.text is not None
            node = _leaf(r, r.text.replace("\n", "") if touched else r.text)
            for left, right in path:
                node = _hash(*left, node, *right)
            proof = _hash(*[d for left, right in path for d in left + right])
            yield r.doc_id, _leaf(r, r.text), subroot, root, proof, node, node == root


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("height, sizes", [(6, [1]), (6, [2]), (2, [1, 1]), (1, [40, 1, 3, 9, 10]), (2, [1, 28, 82])])
def test_every_proof_matches_a_plain_tree(spark, height, sizes):
    rng = random.Random(5)
    sources = [s for s, n in zip([None, "a", "Z", "é", "b"], sizes) for _ in range(n)]
    ids = rng.sample(range(1000), len(sources))
    docs = spark.createDataFrame([(i, f"text\n{i % 7}" if i % 3 else "flat", "en", s, i) for i, s in zip(ids, sources)], SCHEMA)
    assert _sorted(checked_manifest(docs, height).collect()) == _sorted(_brute_force(docs.collect()))


def test_odd_and_repeated_rows_are_leaves_too(spark):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).unionByName(
        docs.withColumns({"source": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")}))
    assert _sorted(checked_manifest(docs).collect()) == _sorted(_brute_force(docs.collect()))
    assert checked_manifest(documents(spark, [])).count() == 0
