"""Find documents that contain passages of a benchmark, also with single words changed.

Windows of both texts are hashed under a shape that leaves out one of five
places. However a fifth of the words of a stretch are changed, some window of it
keeps its hash. Hashes that a document shares with the benchmark are only hints:
around each of them the texts are laid side by side and their equal words counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.llm.common import keyed, settled, staged

#: Places of a window that are hashed. In any 11 to 20 words with up to a fifth of them changed, some window is intact at these places.
SHAPE = (0, 1, 2, 4)
#: The same for the passages of ten words, which are too short for it. Shorter ones must occur whole.
TEN, SHAPE_OF_TEN = 10, (0, 1, 2)
#: Words of a passage compared at once, and the share of them that must agree.
STRETCH, AGREEMENT = 20, 0.8
#: Benchmark hashes sent to every executor at once; more of them are searched in blocks.
BROADCAST_ROWS = 2_000_000


def comparable_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, kinds: list[int]) -> DataFrame:
    """Rows for every window of ``words``: ``at``, its first word, ``seed``, its hash, and ``numbers``, the hashes of all words.

    ``kinds`` are lengths of passages in words, with one number for all above ten.
    Windows for fewer than ten words are that many words in a row.

    Words are hashed once, so a seed combines numbers instead of strings.
    """
    df = df.withColumn("numbers", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    starts = F.when(F.size("numbers") > 0, F.sequence(F.lit(0), F.size("numbers") - 1))
    shapes = {n: SHAPE if n > TEN else SHAPE_OF_TEN if n == TEN else range(n) for n in kinds}
    hashes = F.array(*[F.when(F.col("at") + shape[-1] < F.size("numbers"),
                              F.xxhash64(F.lit(n), *[F.get("numbers", F.col("at") + i) for i in shape])) for n, shape in shapes.items()])
    return df.withColumn("at", F.explode(starts)).withColumn("seed", F.explode(hashes)).filter("seed is not null")


def _total(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda a, b: a + b)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark passage that it contains.

    Returns ``id_col``, ``item_id``, ``word`` (where the first agreeing stretch
    would begin in the document, in words; below zero if its start is cut off)
    and ``agreement``, the best share of equal words. A stretch is 20 words of
    the passage, or all of a shorter one, and every stretch that agrees is
    found. Passages of fewer than ten words are found where they occur whole.
    Null and empty texts match nothing, repeated rows give one pair, and extra
    columns are ignored.
    """
    items = benchmark.select(F.col(item_id).alias("item"), comparable_words(F.col(item_text)).alias("words"))
    # The part of the passage that holds all stretches around the window.
    begin = F.greatest(F.lit(0), F.col("at") + SHAPE[-1] + 1 - STRETCH)
    kind = F.least(F.size("words"), F.lit(TEN + 1))
    kinds = sorted(r.kind for r in items.select(kind.alias("kind")).distinct().collect() if r.kind) or [TEN + 1]
    windows = reduce(DataFrame.unionByName, [_seeds(items.filter(kind == n), [n]) for n in kinds])
    seeds = staged(windows.select(
        "seed", "item", (F.col("at") - begin).alias("lead"), F.slice("numbers", begin + 1, 2 * STRETCH - SHAPE[-1] - 1).alias("part"))
        .distinct(), "benchmark-seeds")
    blocks = max(1, -(-seeds.count() // BROADCAST_ROWS))
    texts = _seeds(docs.select(F.col(id_col).alias("doc"), comparable_words(F.col(text_col)).alias("words")), kinds)
    first = F.col("at") - F.col("lead")
    # Only the words to compare leave the join, never a whole text.
    hits = reduce(DataFrame.unionByName, [
        texts.join(F.broadcast(seeds.filter(F.pmod("seed", F.lit(blocks)) == k)), "seed")
        .select("doc", "item", "part", first.alias("first"), F.slice("numbers", F.greatest(first, F.lit(0)) + 1, F.size("part")).alias("seen"))
        for k in range(blocks)])
    # A part may begin before the text does.
    equal = F.transform("part", lambda w, i: F.when(F.get("seen", i + F.least("first", F.lit(0))) == w, 1).otherwise(0))
    length = F.least(F.size("part"), F.lit(STRETCH))
    shares = F.transform(F.sequence(F.lit(0), F.size("part") - length), lambda i: _total(F.slice("equal", i + 1, length)) / length)
    return (settled(hits, {"equal": equal}).filter(_total(F.col("equal")) / length >= AGREEMENT)
            .select("doc", "item", "first", F.posexplode(shares).alias("shift", "agreement"))
            .filter(F.col("agreement") >= AGREEMENT).groupBy("doc", "item")
            .agg(F.min(F.col("first") + F.col("shift")).alias("word"), F.max("agreement").alias("agreement"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_id), "word", "agreement"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text: str = "text", least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that contain no passage of the benchmark, unchanged; ids may be null or repeat.

    Passages of fewer than ``least_words`` words, such as "Why?", occur in clean
    texts as well and remove none.
    """
    rows = keyed(docs, "leak-rows")
    telling = benchmark.filter(F.size(comparable_words(F.col(item_text))) >= least_words)
    leaks = find_leaks(rows, telling, "_row", text_col, item_text=item_text).select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)
