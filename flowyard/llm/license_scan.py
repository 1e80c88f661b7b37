"""Find license notices in texts and say how much of each notice is there, and where.

Templates are cut into three-word grams, and winnowing keeps the smallest hash
of every two neighbours as a fingerprint. Any four words that a text shares with
a template thus meet in the inverted index. Each hit names a template and a
place, where a banded alignment then counts the words that agree in order. Where
several templates meet, the one with the most agreeing words gives the name.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowyard.llm.license_templates import TEMPLATES

GRAM, NEIGHBOURS, BAND = 3, 2, 4
WORD = re.compile(r"[^\W_]+")


def steps(template: np.ndarray) -> int:
    """Distance of the diagonals that are tried; hits in between are aligned along the nearest one."""
    return max(1, len(template) // 20)


def band(template: np.ndarray) -> int:
    """How far words may move: a fifth of a long template may be missing, wherever the hit lies between two diagonals."""
    return max(BAND, len(template) // 5) + steps(template) // 2


#: An alignment's state in one number: agreeing words, then how early the first and how late the last of them stands.
WORDS, FIRST = 1 << 44, 1 << 22
LAST = FIRST - 1


def align(text: np.ndarray, at: int, template: np.ndarray) -> tuple[int, int, int]:
    """Align a template with the text around word ``at``, shifted by up to ``band(template)`` words.

    Returns the number of template words that agree in order, and the first and
    last text word that does.
    """
    shift = band(template)
    begin, places = at - shift, np.arange(2 * shift + 1)
    # The words that the band can reach; nothing agrees before or after the text.
    seen = np.zeros(len(template) + 2 * shift, np.int64)
    low, high = max(begin, 0), min(begin + len(seen), len(text))
    seen[low - begin: high - begin] = text[low:high]
    best = np.zeros(2 * shift + 2, np.int64)
    for j, word in enumerate(template.tolist()):
        place = places + j
        diagonal = best[:-1]
        grown = (np.where(diagonal == 0, (LAST - place) * FIRST, diagonal & ~LAST) + WORDS) | place
        row = np.maximum(best[1:], np.where(seen[j: j + len(places)] == word, grown, 0))
        # The next template word meets the text one word later, so its diagonal neighbour has the same shift.
        best[:-1] = np.maximum.accumulate(row)
    top = int(best.max())
    return top // WORDS, begin + LAST - top // FIRST % FIRST, begin + top % FIRST


class Templates:
    """Templates as word numbers, with the inverted index of their fingerprints."""

    def __init__(self, templates) -> None:
        self.names = [name for name, _ in templates]
        texts = [WORD.findall(text.lower()) for _, text in templates]
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.texts = [np.array([self.numbers[w] for w in t], np.int64) for t in texts]
        self.bags = [Counter(t.tolist()) for t in self.texts]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for k, t in enumerate(self.texts):
            grams = self.grams(t).tolist()
            order = [g * 0x9E3779B97F4A7C15 % (1 << 64) for g in grams]
            chosen = {min(range(i, min(i + NEIGHBOURS, len(grams))), key=order.__getitem__) for i in range(max(1, len(grams) - NEIGHBOURS + 1))}
            for i in sorted(chosen) if grams else ():
                self.places.setdefault(grams[i], []).append((k, i))
        self.known = np.array(sorted(self.places), np.int64)

    def grams(self, words: np.ndarray) -> np.ndarray:
        """Three neighbouring word numbers as one; zero where a word occurs in no template."""
        if len(words) < GRAM:
            return np.zeros(0, np.int64)
        a, b, c = words[:-2].astype(np.int64), words[1:-1], words[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a << 40) | (b << 20) | c, 0)

    def may_match(self, k: int, text: list[int], at: int, least: float) -> bool:
        """Whether enough words of template ``k`` stand around word ``at``, in any order."""
        n, shift = len(self.texts[k]), band(self.texts[k])
        return (self.bags[k] & Counter(text[max(0, at - shift): max(0, at + n + shift)])).total() >= least * n

    def matches(self, text: str, least: float) -> list[tuple[int, float, int, int]]:
        """Template, coverage and character span of every notice in a text."""
        lower = text.lower()
        words = WORD.findall(lower)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        grams = self.grams(numbers)
        hits = np.flatnonzero(np.isin(grams, self.known)) if len(self.known) and grams.any() else ()
        if not len(hits):
            return []
        found, done, ids, tried = [], [-1] * len(self.texts), numbers.tolist(), set()
        for i in hits.tolist():
            for k, j in self.places[int(grams[i])]:
                # Hits on one diagonal lead to the same alignment.
                at = round((i - j) / steps(self.texts[k])) * steps(self.texts[k])
                if i <= done[k] or (k, at) in tried:
                    continue
                tried.add((k, at))
                if self.may_match(k, ids, at, least):
                    n, first, last = align(numbers, at, self.texts[k])
                    if n >= least * len(self.texts[k]):
                        found.append((n, n / len(self.texts[k]), k, first, last))
                        done[k] = last
        best = []
        for _, c, k, a, b in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
            if all(b < first or a > last for _, _, first, last in best):
                best.append((k, c, a, b))
        # Lower-casing can change a text's length, so places are counted in the text itself.
        spans = [m.span() for m in WORD.finditer(text)] if found else []
        if len(spans) != len(words):
            spans = [m.span() for m in WORD.finditer(lower)] if found else []
        return [(k, c, spans[a][0], spans[b][1]) for k, c, a, b in sorted(best, key=lambda x: x[2])]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """License notices in ``docs``: a row for each place at which a template is covered to ``least`` or more.

    Of templates that overlap in the text, the one with the most words there is reported.

    Returns ``id_col``, ``license``, ``template`` (its number), ``coverage``, and
    ``start`` and ``end``, the span in characters. Case and punctuation don't
    count. Templates of fewer than three words are never found. Null and empty
    texts give no rows; repeated rows give theirs again.
    """
    kind, index = docs.schema[id_col].dataType.simpleString(), Templates(templates)

    def run(batches):
        for batch in batches:
            rows = [(i, *m) for i, text in enumerate(batch.column(1).to_pylist()) if text for m in index.matches(text, least)]
            at, which, coverage, start, end = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([
                batch.column(0).take(pa.array(at, pa.int64())), pa.array([index.names[k] for k in which], pa.string()),
                pa.array(which, pa.int32()), pa.array(coverage, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                [id_col, "license", "template", "coverage", "start", "end"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, license string, template int, coverage double, start long, end long")
