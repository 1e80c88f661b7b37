import random
from itertools import combinations

import pytest

from flowyard.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


@pytest.mark.parametrize("broadcast_rows", [400, 10**6])
def test_planted_passages_are_found_and_clean_texts_left_alone(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rng, passages = random.Random(3), invented_texts(12, seed=9, words=40)
    clean, texts, leaks = invented_texts(60, seed=2), [], set()
    for i, t in enumerate(clean[:36]):
        words = passages[i % 12].split()
        if i % 3 == 1:  # a changed word in every ten
            words = [w if k % 10 != 4 else "changed" for k, w in enumerate(words)]
        if i % 3 == 2:
            words = [w.upper() + "," for w in words]
        at = rng.choice([0, len(t)])
        texts.append(f"{t[:at]} {' '.join(words)} {t[at:]}")
        leaks.add((i, i % 12))
    texts += clean[36:] + ODD_TEXTS
    benchmark = spark.createDataFrame([*enumerate(passages), (90, None), (91, "only a few words"), (92, "")], "item_id long, text string")
    docs = documents(spark, texts)
    got = decontamination.find_leaks(docs.union(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == leaks and len(got) == len(leaks)
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(36, len(texts)))


def test_some_window_survives_any_changes_that_still_agree():
    for words in range(10, decontamination.STRETCH + 1):
        shape = decontamination.SHAPE if words > 10 else decontamination.SHAPE_OF_TEN
        windows = [{at + i for i in shape} for at in range(words - shape[-1])]
        assert all(any(w.isdisjoint(changed) for w in windows) for changed in combinations(range(words), words // 5))


def test_short_passages_are_found_wherever_words_are_changed(spark):
    passages, texts, leaks = {10: 2, 11: 2, 15: 3, 20: 4, 33: 6}, [], set()
    # Invented words, none of which occurs twice in a passage.
    benchmark = spark.createDataFrame([(n, " ".join(f"p{n}w{i}" for i in range(n))) for n in passages], "item_id long, text string")
    for n, most in passages.items():
        places = [range(k, n, 5) for k in range(5)] + [random.Random(s).sample(range(n), most) for s in range(20)]
        for changed in [*places, range(0, n, 3)]:
            for before in ("", "one ", "one more "):
                equal = [i not in changed for i in range(n)]
                if any(sum(equal[i:i + 20]) >= 0.8 * min(n, 20) for i in range(max(1, n - 19))):
                    leaks.add((len(texts), n))
                texts.append(before + " ".join(f"p{n}w{i}" if e else "changed" for i, e in enumerate(equal)) + " end")
    got = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == leaks and 200 < len(leaks) < len(texts)


def test_short_passages_are_found_whole(spark):
    passages = ["Why?", "what is it", "who wrote the first letter to them", "one two three four five six seven eight nine"]
    texts = ["so WHY, then", "say what is it", "what it is", "They ask: who wrote the first letter to them", "who wrote the last letter to them",
             "one two three four five six seven eight nine ten", "one two three four five six seven eight ten", ""]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.word, r.agreement) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 1, 1.0), (1, 1, 1, 1.0), (3, 2, 2, 1.0), (5, 3, 0, 1.0)}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "text " * 20)], "item_id long, text string")
    assert decontamination.find_leaks(documents(spark, []), benchmark).count() == 0
    assert decontamination.without_leaks(documents(spark, ["text " * 20]), benchmark.limit(0)).count() == 1


def test_very_short_items_are_reported_but_remove_no_text(spark):
    docs = documents(spark, ["Nobody knew why. It rained.", "What is the capital of France? Paris."])
    benchmark = spark.createDataFrame([(1, "Why?"), (2, "What is the capital of France?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 1), (1, 2)}
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [0]
