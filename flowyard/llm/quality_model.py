"""Score texts for quality with boosted trees that learn from labelled documents.

The trees see only statistics of the text itself: what kinds of characters it
has, how its words and lines repeat, and how long they are.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.llm import boosted_trees
from flowyard.llm.common import sampled, staged

UPPER, LOWER, DIGIT, SPACE, BREAK, STOP, SYMBOL, OTHER = range(8)
_KIND = np.array([BREAK if c == 10 else SPACE if c == 32 or 9 <= c <= 13 else OTHER if c > 126 or c < 32 else
                  DIGIT if chr(c).isdigit() else UPPER if chr(c).isupper() else LOWER if chr(c).islower() else
                  STOP if chr(c) in ".,;:!?'\"()-" else SYMBOL for c in range(256)], np.uint8)
FEATURES = 8 + 9


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all zero for a null or empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, np.float32)
    if not raw:
        return out
    out[:8] = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n = max(1, len(words))
    after = words[1:]
    out[8:] = (np.log1p(n), len(set(words)) / n, len(set(zip(words, after))) / n, sum(map(eq, words, after)) / n,
               len(raw) / n, max(map(len, words), default=0), np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)),
               sum(x.rstrip()[-1:] in b".!?" for x in lines) / max(1, len(lines)))
    return out


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = 50_000) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, to each row of ``docs``.

    The model learns from labelled documents for which ``learns`` (a condition
    on the columns of ``docs``) holds; of more than ``sample_rows`` it takes an
    even sample of about that many, chosen by the hash of their ids. Null labels
    are left out. Null and empty texts are scored like any other, and without
    labels of both kinds every score is the same. Other columns are kept; one
    named ``score`` is replaced.
    """
    @F.pandas_udf("array<float>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x) for x in texts])

    measured = staged(docs.drop("score").withColumns({"_x": statistics(F.col(text_col).cast("string")), "_learns": learns}), "text-statistics")
    known = (measured.filter("_learns").select(F.col(id_col), "_x")
             .join(labels.select(id_col, F.col(label_col).alias("_y")).filter("_y is not null"), id_col).select(id_col, "_x", "_y"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.filter(sampled(F.col(id_col), share)).orderBy(id_col).toPandas()
    rows = np.stack(sample["_x"]).astype(np.float32) if len(sample) else np.zeros((0, FEATURES), np.float32)
    model = boosted_trees.fit(rows, sample["_y"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(features)) if len(features) else [], dtype="float64")

    return measured.withColumn("score", score("_x")).drop("_x", "_learns")
