"""Clean texts line by line and reject documents that lose too much of their text.

Every line is judged by itself: menus, decoration with symbols, shouting,
page furniture such as cookie notices, and fragments without an end. Failing
lines go, and a document goes if little is left of it. Two rules judge whole
texts: too few words, and too many words in passages that repeat. All of it is
built-in column expressions, so no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.llm.common import NON_WORD, settled, text_words

#: Characters that menus, markup and decoration are made of.
SYMBOLS = "[#*$%&|<>]"
#: Page furniture, in short lines.
BOILERPLATE = (r"(?i)\b(accept( all)? cookies|uses? cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved"
               r"|enable javascript|click here|sign up|log ?in|subscribe to|back to top|skip to content|share (this )?on)\b")
#: What stands between the entries of a menu.
SEPARATOR = r"(?:^|[\x20\x09])(?:[|>»›•·]+|::|/)(?=$|[\x20\x09])"
ENDS = r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$"


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads like text. Blank lines pass, as they separate paragraphs."""
    words = F.size(text_words(line))
    marks, capitals = _count(line, SYMBOLS + "+"), _count(line, r"\p{Lu}+")
    # A price, a percentage or a company's name has a symbol or two; decoration and markup are full of them.
    decorated = (marks >= 3) & (marks * 8 >= F.length(line) - words)
    entries = F.regexp_count(line, F.lit(SEPARATOR)) + 1
    menu = (entries >= 3) & (words <= 5 * entries)
    shouting = (words >= 3) & (capitals * 2 > F.length(line) - words)
    furniture = (words <= 12) & line.rlike(BOILERPLATE)
    fragment = (words <= 3) & ~line.rlike(ENDS)
    return (words == 0) | ~(decorated | menu | shouting | furniture | fragment)


def _repeated_windows(windows: str) -> tuple[Column, Column]:
    """The sorted windows of a text, to be stored as ``_sorted``, and the words that lie in repeated ones."""
    marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal windows are neighbours once sorted; the places of all of them are then joined in text order.
    twice = F.filter(F.transform(F.col("_sorted"), lambda x, i: F.when(
        (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]), x["i"])), lambda x: x.isNotNull())
    covered = F.aggregate(F.sort_array(twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, i: F.struct((a["n"] + i + 5 - F.greatest(a["end"], i)).alias("n"), (i + 5).alias("end")))["n"]
    return marked, covered


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; zeros for a null text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    visible = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": text_words(text), "_lines": visible})
    n = F.size("_words")
    windows = F.when(n > 5, F.transform(F.sequence(F.lit(0), n - 5), lambda i: F.xxhash64(
        *[F.get("_words", i + k) for k in range(5)]))).otherwise(F.expr("cast(array() as array<bigint>)"))
    hashed = split.withColumn("_windows", windows)
    marked, covered = _repeated_windows("_windows")
    # Most texts repeat no window, which a hash set tells without sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_sorted", F.when(repeats, marked))
    return settled(ordered, {
        "n_words": n.cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS + "+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.col("_sorted").isNotNull(), covered).otherwise(F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted")


def clean_documents(docs: DataFrame, text_col: str = "text", max_lost: float = 0.3, min_words: int = 10,
                    max_repeated: float = 0.2) -> DataFrame:
    """Add the measures above, ``clean_text``, ``base_failed`` and ``kept`` to each row of ``docs``.

    ``clean_text`` is the text without its failing lines. A document is kept if
    it has ``min_words`` words, no more than ``max_repeated`` of them in
    repeated windows, and lost no more than ``max_lost`` of the characters in
    its words. Null and blank texts are rejected. Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    measured = text_measures(docs, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    cleaned = settled(measured, {"clean_text": F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")})
    left = F.length(F.regexp_replace("clean_text", NON_WORD, ""))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (cleaned.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= (1 - max_lost) * F.col("word_chars"))))
