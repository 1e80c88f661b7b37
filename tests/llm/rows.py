"""Small invented documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(n, seed=1, words=60):
    """``n`` texts of invented words in sentences and lines."""
    rng = random.Random(seed)
    lexicon = ["".join(rng.choices("abdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(w + ("." if i % 9 == 8 else "") + ("\n" if i % 27 == 26 else "")
                     for i, w in enumerate(rng.choices(lexicon, k=rng.randint(words // 2, words)))).replace("\n ", "\n") + "."
            for _ in range(n)]


#: Rows that break careless code: null, empty, blank, one word, odd spaces, non-ASCII, controls and a long text.
ODD_TEXTS = [None, "", " \t\n", "word", "  two\x0bwords \r\n", "\u00a0caf\u00e9\u2003na\u00efve \U0001f600 \u00c9T\u00c9", "a\x00b \x1c c",
             "same line\nsame line\nsame line", "x" * 5000, "long text of words " * 3000]


def documents(spark, texts, first=0):
    """Documents with ids from ``first``, and a column that clashes with names the operators use."""
    rows = [(first + i, t, "en", f"s{i % 3}", len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as hash", "1 as size", "2 as bits", "3 as shard")
