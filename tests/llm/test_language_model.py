import math
import re
import string
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowyard.llm import language_model, markov
from flowyard.llm.common import sampled
from flowyard.llm.language_model import score_texts
from flowyard.llm.queries import modelled_documents
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


def random_model(rng, states=3, symbols=4):
    return markov.HiddenMarkov(*(x / x.sum(axis=a, keepdims=True) for x, a in
                                 ((rng.random(states), 0), (rng.random((states, states)), 1), (rng.random((symbols, states)), 0))))


def path_weights(model, seq):
    """Probability of each path of hidden states together with the sequence."""
    for path in product(range(len(model.start)), repeat=len(seq)):
        p = model.start[path[0]] * model.emit[seq[0], path[0]]
        for (a, b), s in zip(zip(path, path[1:]), seq[1:]):
            p *= model.move[a, b] * model.emit[s, b]
        yield path, p


def test_recursions_match_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    model, seqs = random_model(rng), [[0], [1, 2, 3, 1], [3, 3], [0, 1, 2]]
    ends, flat = np.cumsum([0, *map(len, seqs)]), np.array(sum(seqs, []))
    want = [math.log10(sum(p for _, p in path_weights(model, s))) for s in seqs]
    assert np.allclose(markov.log_likelihood(model, flat, ends), want)
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s in seqs:
        total = sum(p for _, p in path_weights(model, s))
        for path, p in path_weights(model, s):
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for symbol, a in zip(s, path):
                emit[symbol, a] += p / total
    got = markov.expected_counts(model, flat, ends)
    assert np.allclose(got.start, start) and np.allclose(got.move, move) and np.allclose(got.emit, emit)


def split_words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))), ""]


@pytest.mark.parametrize("known", [100_000, 60, 0])
def test_unigram_scores_match_brute_force(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN", known)
    texts = ODD_TEXTS + invented_texts(80)
    split = [split_words(t) for t in texts]
    count = Counter(w for i, s in enumerate(split) if i % 4 for w in s)
    total = sum(count.values())
    rows = {r.doc_id: r for r in score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0).collect()}
    for i, words in enumerate(split):
        want = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(rows[i].base_score, want, rel_tol=1e-9) and math.isfinite(rows[i].score) and rows[i].score < 0


def forward_backward(model, rows):
    """Log10 probability of a sequence and the chance of each state at each place, from the emissions of its words."""
    ahead, behind = [model.start * rows[0]], [np.ones(len(model.start))]
    for e in rows[1:]:
        ahead.append(ahead[-1] @ model.move * e)
    for e in rows[:0:-1]:
        behind.insert(0, model.move @ (e * behind[0]))
    return math.log10(ahead[-1].sum()), [a * b / ahead[-1].sum() for a, b in zip(ahead, behind)]


@pytest.mark.parametrize("most_known", [60, 0])
def test_scores_match_a_model_with_an_emission_row_for_every_word(spark, monkeypatch, most_known):
    shared, least, used = language_model.SHARED, 3, {}
    monkeypatch.setattr(language_model, "KNOWN", most_known)
    monkeypatch.setattr(language_model, "OWN", least)

    def fixed(sequences, vocabulary, states, rounds):
        used["weight"], used["model"] = vocabulary.weight, random_model(np.random.default_rng(5), states, len(vocabulary.weight))
        return used["model"]

    monkeypatch.setattr(language_model, "train", fixed)
    texts = [None, "", "never seen", *[t[:300] for t in invented_texts(40)]]
    got = {r.doc_id: r.score for r in score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0, states=3).collect()}
    model, split = used["model"], [split_words(t) for t in texts]
    count = Counter(w for i, words in enumerate(split) if i % 4 for w in words)
    known = sorted(count, key=lambda w: (-count[w], w))[: len(used["weight"]) - shared]
    symbol = {w: known.index(w) if w in known else len(known) + crc32(w[-2:].encode()) % shared for words in split for w in words}
    expected = {w: np.zeros(3) for w in symbol}
    for i, words in enumerate(split):
        if i % 4:
            for w, chance in zip(words, forward_backward(model, [model.emit[symbol[w]] for w in words])[1]):
                expected[w] += chance
    emit = {w: model.emit[symbol[w]] for w in known}
    for s in range(len(known), len(known) + shared):
        words = [w for w in symbol if symbol[w] == s and count[w]]
        weight, tokens, left = sum(count[w] + 0.1 for w in words) + 0.1, sum(expected[w] for w in words), 1
        for w in [w for w in words if count[w] >= least]:
            share = (expected[w] + 50 * (count[w] + 0.1) / weight) / (tokens + 50)
            emit[w], left = model.emit[s] * share, left - share
        rest = sum(count[w] + 0.1 for w in words if count[w] < least) + 0.1
        emit.update({w: model.emit[s] * left * (count[w] + 0.1) / rest for w in symbol if symbol[w] == s and count[w] < least})
    assert 5 < sum(w not in known and count[w] >= least for w in symbol) and any(count[w] in (1, 2) for w in symbol)
    for i, words in enumerate(split):
        assert math.isclose(got[i], forward_backward(model, [emit[w] for w in words])[0], rel_tol=1e-6)


def test_states_part_by_language_however_the_texts_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 100)
    monkeypatch.setattr(language_model, "SYMBOLS", 70)
    rng = np.random.default_rng(4)
    languages = [[f"{x}{i}" for i in range(30)] for x in "abc"]
    texts = [" ".join(rng.choice(languages[i % 3], 40)) for i in range(300)]
    rows = score_texts(documents(spark, texts), F.lit(True), states=3).toPandas()
    # Knowing the language leaves 30 words to choose from instead of 90.
    assert (rows.score - rows.base_score).mean() > 0.9 * 40 * math.log10(3) - 2


def test_hidden_states_beat_the_unigram_model_on_held_out_documents(spark, sf001):
    held = modelled_documents(spark, sf001).filter("held_out").toPandas()
    assert held.score.sum() > held.base_score.sum() + 0.02 * held.n_tokens.sum()


def test_empty_table_and_no_training_texts(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    assert all(r.n_known == 0 and r.score < 0 for r in score_texts(documents(spark, ["a b", None]), F.lit(False)).collect())


def test_a_tiny_share_of_very_many_rows_is_still_a_sample(spark):
    rows = spark.range(20_000_000)
    assert 3 <= rows.filter(sampled(F.col("id"), 5e-7)).count() <= 25
    assert rows.filter(sampled(F.col("id"), 1.0)).count() == 20_000_000 and rows.filter(sampled(F.col("id"), 0.0)).count() == 0
