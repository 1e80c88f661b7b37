"""The credentials in these tests are made up."""

import random
import re

from pyspark.sql import functions as F

from flowyard.llm.queries import secret_spans
from flowyard.llm.secret_scan import find_secrets
from tests.llm.rows import ODD_TEXTS, documents, invented_texts

KEY, VALUE, DIGEST = "AKIA" + "Q7Z2" * 4, "s3cr3t/Value+0123", "0123456789abcdef0123"
RANDOM_WORD = "wJalrXUtnFEMIK7MDENGbPxRfiCYzEXAMPLE"


def _parts(spark, texts):
    return {r.doc_id: [(p.kind, texts[r.doc_id][p.start:p.end]) for p in r.parts] for r in find_secrets(documents(spark, texts)).collect()}


def test_certain_secrets_match_the_plain_definition(spark):
    rng = random.Random(4)
    bits = ["password", "TOKEN", "api_key", "apikey", " ", "  ", ":", "=", '"', "'", KEY, "AKIA7", VALUE, DIGEST, "short", "é", "\n", "ſecret", "."]
    texts = ["".join(rng.choices(bits, k=rng.randint(5, 60))) for _ in range(300)]
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 0, 18), "hex": ("[0-9a-f]+", 0, 0, 16)}
    found = {r.doc_id: r.parts for r in find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), n, k, m.end()) for n, (k, (p, flags, group, least)) in enumerate(kinds.items())
                for m in re.finditer(p, text, flags) if len(m[group]) >= least]
        assert [(p.start, list(kinds).index(p.kind), p.kind, p.end) for p in found[i] if p.kind in kinds] == sorted(want)


def test_weak_parts_count_only_together(spark):
    name, url, weak = "username: deploy", "https://db.example.com/main", "password = hunter2"
    texts = [name, url, weak, RANDOM_WORD, f"{name} {weak}", f"{url} {weak}",
             f"{name}\n{weak}\n{url}", f"{KEY} and {RANDOM_WORD}", f"{name}, token: {VALUE}",
             f"{name}\n\n{weak} {url}", f"{name} {'far ' * 200} {weak} {url}"]
    found = _parts(spark, texts)
    assert all(found[i] == [] for i in (0, 1, 2, 3, 4, 5, 9, 10))
    assert found[6] == [("identifier", name), ("secret", weak), ("endpoint", url)]
    assert found[7] == [("access", KEY), ("secret", RANDOM_WORD)]
    assert found[8] == [("identifier", name), ("assign", f"token: {VALUE}")]


def test_clean_odd_repeated_and_long_texts(spark):
    long = "user: someone " * 50_000 + "token=abcdef " * 50_000 + "a." * 200_000
    texts = ODD_TEXTS + invented_texts(20) + [long]
    docs = documents(spark, texts)
    rows = find_secrets(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(texts) and not any(r.parts or r.credentials for r in rows)
    assert find_secrets(documents(spark, [])).count() == 0
    assert find_secrets(docs.withColumn("doc_id", F.lit(None).cast("long"))).filter("doc_id is null").count() == len(texts)


def test_spans_are_listed_in_order_and_hashed(spark):
    text = f"é token={DIGEST} {KEY}"
    row = secret_spans(documents(spark, [text, None])).orderBy("doc_id").collect()
    start = text.index(DIGEST)
    spans = f"assign:2:{start + 20},hex:{start}:{start + 20},access:{start + 21}:{start + 41}"
    assert row[0].spans == spans and (row[0].n_assign, row[0].n_access, row[0].n_hex) == (1, 1, 1)
    assert row[1].spans == "" and row[1].base_sha256.startswith("e3b0c44298fc1c14")
