import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowyard.llm import token_store
from flowyard.llm.huffman import STRIDE, CodeBook, code_lengths
from flowyard.llm.tokens import TextEncoder, encoder
from tests.llm.rows import ODD_TEXTS, documents, invented_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = random.Random(1)
    for n in (2, 3, 10, 300):
        counts = np.array([rng.randint(1, 10 ** rng.randint(1, 3)) for _ in range(n)])
        assert counts @ code_lengths(counts, 16) == huffman_cost(counts.tolist())
    steep = np.array([2**k for k in range(40)])
    lengths = code_lengths(steep, 8)
    assert lengths.max() == 8 and sum(2.0 ** -lengths) <= 1 and list(lengths) == sorted(lengths, reverse=True)
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_blocks_come_back_from_their_bits():
    rng = np.random.default_rng(5)
    sizes = [0, 1, STRIDE, STRIDE + 1, 0, 3, 10_000]
    ends = np.cumsum([0, *sizes])
    ids = np.minimum(rng.geometric(0.02, ends[-1]) * 7, 50_000)
    kinds, counts = np.unique(ids, return_counts=True)
    book = CodeBook(kinds, code_lengths(counts))
    payload, edges, checkpoints = book.encode(ids, ends)
    assert len(payload) <= 2 * len(ids)
    for k, n in enumerate(sizes):
        got = book.decode(payload[edges[k]: edges[k + 1]], checkpoints[k]).reshape(-1)[:n]
        assert got.tolist() == ids[ends[k]: ends[k + 1]].tolist()


def test_encoder_matches_the_plain_tokenizer():
    rng = random.Random(2)
    odd = list("ab. ,'\n\t!1 é  \x1c\x0b_- ́s")
    texts = ODD_TEXTS + invented_texts(30) + ["a<|endoftext|> b", "don't we'll x'sy “q” — 日本"]
    texts += ["".join(rng.choices(odd, k=rng.randint(1, 30))) for _ in range(5000)]
    plain = [x.ids for x in Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for part in (slice(None), slice(0, 30), slice(50, None)):
        got = [ids[i:j].tolist() for ids, ends in encoder(VOCABULARY).encode(pa.array(texts)[part]) for i, j in zip(ends[:-1], ends[1:])]
        assert got == plain[part]


def test_stored_ids_are_read_back_in_order(spark, scratch):
    texts = invented_texts(80) + ODD_TEXTS + ["copy"] * 40
    token_store.write_tokens(documents(spark, texts).orderBy("text"), f"{scratch}/store", VOCABULARY)
    rows = sorted(token_store.read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.doc_id)
    coder, start = Tokenizer.from_file(VOCABULARY), 0
    assert len(rows) == len(texts)
    for i, (r, text) in enumerate(zip(rows, texts)):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_each_text_is_compressed_once_however_many_files_it_takes(spark, scratch, monkeypatch):
    compress, seen = token_store._compress, spark.sparkContext.accumulator(0)

    def counted(*args):
        def run(batches, inner=compress(*args)):
            for batch in inner(batches):
                seen.add(batch.num_rows)
                yield batch
        return run

    monkeypatch.setattr(token_store, "_compress", counted)
    monkeypatch.setattr(token_store, "PART_IDS", 200)
    docs = documents(spark, invented_texts(60)).selectExpr("if(doc_id % 20 = 0, null, doc_id) as doc_id", "text").repartition(5)
    token_store.write_tokens(docs, f"{scratch}/store", VOCABULARY)
    rows = sorted(token_store.read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert seen.value == 60 and spark.read.parquet(f"{scratch}/store/texts").select("part").distinct().count() > 4
    assert [r.doc_id for r in rows] == [None] * 3 + [i for i in range(60) if i % 20]
    assert all(a.start + len(a.ids) // 4 == b.start for a, b in zip(rows, rows[1:]))


def test_empty_store(spark, scratch):
    token_store.write_tokens(documents(spark, []), f"{scratch}/store", VOCABULARY)
    assert token_store.read_tokens(spark, f"{scratch}/store").count() == 0


def test_new_words_go_through_the_tokenizer_side_by_side(monkeypatch):
    coder, given, encode = TextEncoder(VOCABULARY), [], TextEncoder._ids
    monkeypatch.setattr(coder, "_ids", lambda texts: given.extend(texts) or encode(coder, texts))
    texts = [" ".join(f"{w}wort{'ß' if i % 2 else ''}" for i, w in enumerate(invented_texts(20, seed=k)[0].split())) + end
             for k, end in enumerate(("", " ", "\n\n", "　", "  x", "'s 't", " \t y"))]
    texts.append(" ".join(f"n{i}{'xyz'[i % 3]}" for i in range(3000)))
    got = [ids[i:j].tolist() for ids, ends in coder.encode(pa.array(texts)) for i, j in zip(ends[:-1], ends[1:])]
    assert got == [x.ids for x in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert len(given) < 300
