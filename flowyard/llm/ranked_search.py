"""The best documents of a corpus for each of many questions, found exactly.

A document keeps only the terms that some question has, in order of their
frequency, so documents with common beginnings share the branches of a tree. The
largest term counts and the smallest length measure below a node bound the score
of all documents there. The tree is searched depth first, and a branch is left
as soon as its bound can't reach the questions' best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowyard.llm.common import staged

#: Bytes of a text as its terms have them: ASCII letters in lower case, digits, and all of longer characters; the rest parts terms.
TERM_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Documents below which a node is not divided further, and questions that share a tree.
LEAF, TOGETHER = 16, 256
#: Bytes of questions whose terms are looked for at once; each block of them reads the corpus once.
QUESTION_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max


def text_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


class Questions:
    """Questions by number, each with its terms, as ranks from the most frequent term down, and how often it repeats them."""

    def __init__(self, numbers: np.ndarray, counts: list[Counter], ranks: dict[bytes, int], weights: np.ndarray) -> None:
        self.numbers, self.sizes = numbers, np.array([len(c) for c in counts], np.int64)
        self.known, self.terms = np.unique([ranks[t] for c in counts for t in c], return_inverse=True)
        self.repeats = np.array([n for c in counts for n in c.values()], np.int64)
        self.weights = weights[self.known]


def term_vectors(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """``id``, the number ``n`` of all terms, and ``terms`` and ``tfs`` for the terms that are in ``numbers``."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        number, ints = known.value.get, pa.list_(pa.int32())
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                terms = text_terms(text)
                counts = Counter(map(number, terms))
                counts.pop(None, None)
                sizes.append(len(terms))
                found.append(counts)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(map(list, found), ints),
                                   pa.array([list(c.values()) for c in found], ints)], ["id", "n", "terms", "tfs"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary")).mapInArrow(
        run, "id long, n long, terms array<int>, tfs array<int>")


class Search:
    """Searches trees of documents one after another, keeping the best ``k`` documents of each question.

    ``texts`` and ``words`` are the numbers of documents with a term and of all their terms.
    """

    def __init__(self, questions: Questions, texts: int, words: int, k: int) -> None:
        self.known, self.weights, self.texts, self.words, self.k = questions.known, questions.weights, texts, words, k
        self.numbers = questions.numbers
        self.asked = (np.arange(len(self.numbers)), questions.sizes, questions.terms, questions.repeats)
        self.least = np.ones(len(self.numbers), np.int64)
        self.found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        self.waiting = 0

    def scores(self, terms, tfs: np.ndarray, m: int, asked) -> np.ndarray:
        """Scores of the questions ``asked`` for a document with these terms and measure."""
        parts = np.zeros(len(self.weights), np.int64)
        parts[terms] = self.weights[terms] * ((1_000_000_000 * tfs) // (1000 * tfs + 12 * m))
        _, sizes, wanted, repeats = asked
        return np.add.reduceat(parts[wanted] * repeats, np.cumsum(sizes) - sizes)

    def keep(self, questions: np.ndarray, scores: np.ndarray, doc: int) -> None:
        """Note a document; from time to time drop all but the best and raise the score that others must reach."""
        self.found.append((questions, scores, np.full(len(questions), doc)))
        self.waiting += len(questions)
        if self.waiting > 2 * self.k * len(self.least):
            self.best()

    def best(self) -> tuple[np.ndarray, ...]:
        questions, scores, ids = map(np.concatenate, zip(*self.found, strict=True))
        at = np.lexsort((ids, -scores, questions))
        place = np.arange(len(at)) - np.searchsorted(questions[at], questions[at])
        last = at[place == self.k - 1]
        self.least[questions[last]] = scores[last]
        at = at[place < self.k]
        self.found, self.waiting = [(questions[at], scores[at], ids[at])], 0
        return self.found[0]

    def add(self, ids: np.ndarray, n: np.ndarray, owners: np.ndarray, ranks: np.ndarray, tfs: np.ndarray) -> None:
        """Search the tree of a batch of documents; ``owners`` says which of them each term belongs to."""
        terms = np.minimum(np.searchsorted(self.known, ranks), len(self.known) - 1)
        asked_for = self.known[terms] == ranks
        owners, terms, tfs = owners[asked_for], terms[asked_for], tfs[asked_for]
        inner = np.lexsort((terms, owners))
        terms, tfs, sizes = terms[inner], tfs[inner], np.bincount(owners, minlength=len(ids))
        # Documents in the order of their branches: those below a node are neighbours.
        ends = np.concatenate(([0], np.cumsum(sizes)))
        raw, at = terms.astype(">u4").tobytes(), (4 * ends).tolist()
        docs = np.array(sorted(range(len(ids)), key=[raw[i:j] for i, j in zip(at, at[1:], strict=False)].__getitem__), np.int64)
        sizes = sizes[docs]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        entries = np.repeat(ends[docs] - starts[:-1], sizes) + np.arange(starts[-1])
        terms, tfs, ids = terms[entries], tfs[entries], ids[docs]
        m = 75 + (25 * n[docs] * self.texts) // max(self.words, 1)

        nodes = [(0, len(ids), 0, self.asked)]
        while nodes:
            low, high, depth, asked = nodes.pop()
            below, most = slice(starts[low], starts[high]), np.zeros(len(self.weights), np.int64)
            np.maximum.at(most, terms[below], tfs[below])
            within = self.scores(slice(None), most, m[low:high].min(), asked) >= self.least[asked[0]]
            if not within.any():
                continue
            if not within.all():
                wide = np.repeat(within, asked[1])
                asked = (asked[0][within], asked[1][within], asked[2][wide], asked[3][wide])
            depth = self.parting(terms, starts, low, high, depth)
            if high - low <= LEAF or depth == sizes[high - 1]:
                for i in range(low, high):
                    mine = slice(starts[i], starts[i + 1])
                    scores = self.scores(terms[mine], tfs[mine], m[i], asked)
                    good = scores >= self.least[asked[0]]
                    self.keep(asked[0][good], scores[good], ids[i])
                continue
            # Documents that end at this node come before those that go on.
            following = np.where(sizes[low:high] > depth, terms[np.minimum(starts[low:high] + depth, len(terms) - 1)], -1)
            cuts = [low, *(low + 1 + np.flatnonzero(np.diff(following))).tolist(), high]
            nodes += [(i, j, depth, asked) for i, j in zip(cuts, cuts[1:], strict=False)]

    @staticmethod
    def parting(terms: np.ndarray, starts: np.ndarray, low: int, high: int, depth: int) -> int:
        """The number of terms that all documents of a node share from the first one on; they share ``depth`` at least."""
        first, last = terms[starts[low] + depth: starts[low + 1]], terms[starts[high - 1] + depth: starts[high]]
        shared = min(len(first), len(last))
        apart = np.flatnonzero(first[:shared] != last[:shared])
        return depth + (int(apart[0]) if len(apart) else shared)


def _block(docs: DataFrame, items: pa.Table, id_col: str, text_col: str, item_type: str, k: int) -> DataFrame:
    """The best documents for a block of questions."""
    context = docs.sparkSession.sparkContext
    counts = [Counter(text_terms(t)) for t in items["text"].to_pylist()]
    terms = sorted(set().union(*counts))
    vectors = staged(term_vectors(docs, id_col, text_col, {t: i for i, t in enumerate(terms)}), "term-vectors")
    texts, words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    order = np.argsort(-holding, kind="stable")
    ranks = np.empty(len(terms), np.int64)
    ranks[order] = np.arange(len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holding[order].tolist()], np.int64)
    places, asked = dict(zip(terms, ranks.tolist(), strict=True)), np.array([i for i, c in enumerate(counts) if c], np.int64)
    groups = [asked[i: i + TOGETHER] for i in range(0, len(asked), TOGETHER)]
    shared = context.broadcast((items["item"].combine_chunks(), ranks, [Questions(g, [counts[i] for i in g], places, weights) for g in groups]))

    def run(batches):
        names, ranks, groups = shared.value
        searches = [Search(questions, texts, words, k) for questions in groups]
        for batch in batches:
            found = batch.column(2)
            owners = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
            terms, tfs = (c.flatten().to_numpy().astype(np.int64) for c in (found, batch.column(3)))
            # A document without an id comes last among equals.
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for search in searches if len(batch) else ():
                search.add(ids, batch.column(1).to_numpy(), owners, ranks[terms], tfs)
        for search in searches:
            at, scores, ids = search.best()
            numbers = search.numbers[at]
            yield pa.record_batch([pa.array(numbers), names.take(pa.array(numbers)), pa.array(scores), pa.array(ids, mask=ids == NO_ID)],
                                  ["question", "item", "score", "id"])

    return vectors.mapInArrow(run, f"question long, item {item_type}, score long, id long")


def best_documents(docs: DataFrame, questions: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each row of ``questions``.

    A term is a run of ASCII letters, digits and longer characters; only A-Z are
    lower-cased. A score adds up, over the question's terms, the term's weight
    times its share, which grows with its count in the document and falls with
    the document's length. Both are whole numbers, so scores are exact.

    Returns ``item_col``, ``rank`` from 1, ``id_col`` (long) and ``score``. Equal
    scores are ranked by id, nulls last; documents that share no term with the
    question have no row. Null and empty texts have no terms. Repeated documents
    take a rank each. Repeated questions count once, and different texts under
    one id are ranked by themselves. Other columns are ignored.
    """
    items = questions.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").cast("binary").alias("text")).distinct()
    kind = items.schema["item"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUESTION_BYTES + 1
    found = None
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).toArrow()
        best = _block(docs, block, id_col, text_col, kind, k).withColumn("block", F.lit(b))
        found = best if found is None else found.unionByName(best)
    place = Window.partitionBy("block", "question").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
