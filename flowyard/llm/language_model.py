"""Score texts by a hidden Markov language model that learns from the corpus.

Latent states pick up what kinds of words follow each other, such as the
language of a text. Every word that occurs often enough in training has
emission probabilities of its own. Rarer words share a symbol with those that
end alike, and within it a word has the probability of its own count, so the
model covers every word, seen or not, and its probabilities sum to one.

The most frequent words travel to the executors. What is learned about all
others stays in a Spark table that grows with the corpus, and reaches the texts
by a join on the word. All counts, from the first states to the last round of
Baum-Welch, are sums over all training texts.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.llm import markov
from flowyard.llm.common import staged
from flowyard.llm.markov import HiddenMarkov

#: Words that travel to the executors, those among them that keep apart in every round of training, and shared symbols for the rest.
KNOWN, SYMBOLS, SHARED = 100_000, 20_000, 1_000
#: Training occurrences from which any other word has emissions of its own.
OWN = 10
#: Bits that tell tasks which words may have emissions of their own. With very many such words more of the others pass, which costs only time.
FILTER_BITS = 1 << 23
#: Frequent words whose company in texts sets the first states apart.
ANCHORS = 200
#: The end of a text, as a word: no real word is empty.
END = b""
#: Training texts are cut into segments of this many tokens; scoring never cuts.
SEGMENT = 512
#: Sixteen size classes for each doubling of a count.
SIZE_CLASS = "floor(16 * log2(n))"
#: Distinct words that a task counts before it passes them on, and tokens worked on at once.
HELD, WORK = 300_000, 250_000


def shared_symbol(word: bytes) -> int:
    """The symbol of words that end alike."""
    return crc32(word.decode("utf-8", "replace")[-2:].encode()) % SHARED


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the only column of ``texts``."""
    def run(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(tokens(text))
                if len(held) > HELD:
                    yield pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
                    held = Counter()
        yield pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lowest_known(counts: DataFrame) -> int | None:
    """The lowest size class of counts such that no more than ``KNOWN`` words lie in it or above."""
    classes = counts.groupBy(F.expr(SIZE_CLASS).alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()
    lowest, total = None, 0
    for r in classes:
        total += r.words
        if total > KNOWN:
            break
        lowest = r["size"]
    return lowest


def _shared(word: str = "word") -> Column:
    """The number of the symbol that a word shares with those that end alike."""
    return F.crc32(F.right(F.col(word).cast("string"), F.lit(2)).cast("binary")) % SHARED


class Vocabulary:
    """What the executors need to know about words: the known ones with their counts, and the weight of each symbol."""

    def __init__(self, counts: DataFrame) -> None:
        self.n, self.words = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
        self.lowest = _lowest_known(counts)
        known = sorted(((bytes(r.word), r.n) for r in counts.filter(self.is_known()).collect()), key=lambda x: (-x[1], x[0]))
        self.place = {word: i for i, (word, _) in enumerate(known)}
        size = np.array([n for _, n in known], np.float64)
        #: One symbol for each known word, then the shared ones, each with room for one word not seen in training.
        self.weight = np.concatenate((size + 0.1, np.full(SHARED, 0.1)))
        for r in counts.filter(~self.is_known()).groupBy(_shared().alias("ending")).agg(F.sum(F.col("n") + 0.1).alias("weight")).collect():
            self.weight[len(known) + r.ending] += r.weight
        # Words that are too rare to tell how each state uses them learn together with those that end alike.
        enough = int((size >= OWN).sum())
        endings = np.array([shared_symbol(w) for w, _ in known] + list(range(SHARED))) + len(known)
        #: What each symbol learns with, in the first rounds of training and in the last.
        self.first_ties, self.last_ties = (np.where(np.arange(len(endings)) < min(most, enough), np.arange(len(endings)), endings)
                                           for most in (SYMBOLS, len(known)))
        self.log_count = np.log10(size + 0.1)
        self.log_total = float(np.log10(self.n + 0.1 * (self.words + 1)))

    def is_known(self) -> Column:
        """Whether the count ``n`` makes a word one of the known ones."""
        return F.lit(False) if self.lowest is None else F.expr(f"{SIZE_CLASS} >= {self.lowest}")


def _read_texts(known: Vocabulary):
    """Per text: its symbols, the sum over known words, and its other words with the places where they stand."""

    def run(batches):
        for batch in batches:
            rows, others, times, cuts = [], [], [], [0]
            for text in batch.column(1):
                words = tokens(text.as_py())
                symbols = np.fromiter(map(known.place.get, words, repeat(-1)), np.int32, len(words))
                rest, number = np.flatnonzero(symbols < 0), {}
                base = known.log_count[symbols[symbols >= 0]].sum()
                which = np.array([number.setdefault(words[i], len(number)) for i in rest.tolist()], np.int32)
                if len(rest):
                    symbols[rest] = np.array([len(known.place) + shared_symbol(w) for w in number], np.int32)[which]
                rows.append((len(words), len(words) - len(rest), float(base), symbols.tobytes(), which.tobytes()))
                others.append(pa.array(list(number), pa.binary()))
                times.append(np.bincount(which, minlength=len(number)))
                cuts.append(cuts[-1] + len(number))
            if rows:
                rare = pa.StructArray.from_arrays([pa.concat_arrays(others), pa.array(np.concatenate(times), pa.int64())], ["word", "times"])
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary()), strict=True)]
                yield pa.record_batch([batch.column(0), batch.column(2), *columns, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)],
                                      ["id", "learns", "n_tokens", "n_known", "base", "symbols", "which", "rare"])

    return run


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers in a column of binaries, and where each row's begin and end."""
    col = column.cast(pa.large_binary())
    offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset: col.offset + len(col) + 1]
    return np.frombuffer(col.buffers()[2] or b"", np.int32)[offsets[0] // 4: offsets[-1] // 4], (offsets - offsets[0]) // 4


def _segments(symbols: np.ndarray, ends: np.ndarray):
    """Blocks of the sequences, cut into segments, as ``(symbols, ends)``."""
    cuts = [np.arange(i + SEGMENT, j, SEGMENT) for i, j in zip(ends[:-1], ends[1:]) if j - i > SEGMENT]
    ends, at = np.unique(np.concatenate([ends, *cuts])), 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + WORK, "right")) - 1)
        yield symbols[ends[at]: ends[to]], ends[at: to + 1] - ends[at]
        at = to


def _first_model(sequences: DataFrame, weight: np.ndarray, states: int) -> HiddenMarkov:
    """States that begin as the company of frequent words: what else stands in the training texts that hold them.

    Counts how many segments hold each pair of frequent words, then takes words
    whose company differs most, such as the articles of different languages.
    """
    anchors = min(ANCHORS, len(weight) - SHARED)
    overall, move = weight / weight.sum(), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)

    def counted(batches):
        total = np.zeros((anchors, anchors))
        for batch in batches:
            for symbols, ends in _segments(*_numbers(batch.column(0))):
                holds, frequent = np.zeros((len(ends) - 1, anchors), np.float32), symbols < anchors
                holds[np.repeat(np.arange(len(ends) - 1), np.diff(ends))[frequent], symbols[frequent]] = 1
                total += holds.T @ holds
        one, other = np.nonzero(total)
        yield pa.record_batch([pa.array(one), pa.array(other), pa.array(total[one, other])], ["one", "other", "n"])

    pairs = sequences.select("symbols").mapInArrow(counted, "one long, other long, n double").groupBy("one", "other").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros((anchors, anchors))
    together[pairs["one"], pairs["other"]] = pairs["n"]
    emit = np.tile(overall[:, None], (1, states))
    if together.any():
        company = together / np.maximum(np.diag(together), 1)[:, None]
        # Words that are as common everywhere tell nothing apart, so only the difference from the average counts.
        shape = company - np.diag(together) / np.diag(together).max()
        shape /= np.linalg.norm(shape, axis=1, keepdims=True) + 1e-9
        chosen = [int(np.abs(company - company[0]).sum(axis=1).argmax())]
        while len(chosen) < states:
            chosen.append(int((shape @ shape[chosen].T).max(axis=1).argmin()))
        emit[:anchors] *= company[chosen].T + 0.01
    return HiddenMarkov(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _names(states: int) -> list[str]:
    return [f"s{k}" for k in range(states)]


def _next_round(sequences: DataFrame, model: HiddenMarkov, weight: np.ndarray, tie: np.ndarray) -> HiddenMarkov:
    """The model that fits the expected counts of ``model``, summed over all sequences.

    Symbols with the same ``tie`` are counted together and keep their relative weight in every state.
    """
    states, size = len(model.start), len(weight)
    names = _names(states)

    def counted(batches):
        total = np.zeros((size + states + 1, states))
        for batch in batches:
            for symbols, ends in _segments(*_numbers(batch.column(0))):
                more = markov.expected_counts(model, symbols, ends)
                # One table of sums: a row per symbol, then one per state for the moves from it, then the starts.
                for part, at in ((more.emit, 0), (more.move, size), (more.start[None, :], size + states)):
                    total[at: at + len(part)] += part
        total[:size] = np.stack([np.bincount(tie, total[:size, k], size) for k in range(states)], axis=1)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(rows), *(pa.array(total[rows, k]) for k in range(states))], ["line", *names])

    sums = (sequences.select("symbols").mapInArrow(counted, "line long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    table = np.zeros((size + states + 1, states))
    table[sums["line"].to_numpy(np.int64)] = sums[names].to_numpy()
    tied = np.bincount(tie, weight, size)
    model = markov.updated(HiddenMarkov(table[-1], table[size: -1], table[:size]), tied / tied.sum())
    return HiddenMarkov(model.start, model.move, model.emit[tie] * (weight / tied[tie])[:, None])


def train(sequences: DataFrame, vocabulary: Vocabulary, states: int, rounds: int) -> HiddenMarkov:
    """Baum-Welch over all rows of ``sequences``, whose column ``symbols`` holds symbol numbers."""
    model = _first_model(sequences, vocabulary.weight, states)
    for ties in [vocabulary.first_ties] * (rounds - 1) + [vocabulary.last_ties]:
        model = _next_round(sequences, model, vocabulary.weight, ties)
    return model


def _rare_tokens(symbols: np.ndarray, ends: np.ndarray, which: np.ndarray, sizes: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of words that are not known stand, and the number of each one's word among those of all rows."""
    at = np.flatnonzero(symbols >= known)
    row = np.searchsorted(ends, at, "right") - 1
    return at, which + (np.cumsum(sizes) - sizes)[row]


def _own_words_filter(own: DataFrame) -> np.ndarray:
    """One bit per value of a word's CRC-32, set for all words of ``own``; its size is the same for any corpus."""
    at = F.crc32("word") % FILTER_BITS
    rows = (own.select(at.alias("at")).groupBy(F.expr("at div 32").alias("line")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("bits"))
            .toPandas())
    lines = np.zeros(FILTER_BITS // 32, np.uint32)
    lines[rows["line"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return lines.view(np.uint8)


def word_counts_by_state(read: DataFrame, model: HiddenMarkov, own_words: np.ndarray) -> DataFrame:
    """The expected training tokens of each shared symbol in each state: ``ending``, ``word``, ``s0``, ``s1`` and so on.

    Words that pass the filter ``own_words`` have rows of their own; ``word`` is null for all others of the symbol together.
    """
    names, known = _names(len(model.start)), len(model.emit) - SHARED

    def table(ending, words, total):
        return pa.record_batch([pa.array(ending, pa.int64()), words, *(pa.array(total[:, k]) for k in range(len(names)))], ["ending", "word", *names])

    def run(batches):
        bits, others = np.unpackbits(own_words, bitorder="little").view(bool), np.zeros((SHARED, len(names)))
        for batch in batches:
            (symbols, ends), (which, _) = _numbers(batch.column(0)), _numbers(batch.column(1))
            lists = batch.column(2)
            at, number = _rare_tokens(symbols, ends, which, lists.value_lengths().fill_null(0).to_numpy(), known)
            listed = lists.flatten().field("word")
            passes = bits[np.fromiter((crc32(w) % FILTER_BITS for w in listed.to_pylist()), np.int64, len(listed))]
            words = listed.filter(pa.array(passes)).dictionary_encode()
            code = np.full(len(listed), -1)
            code[passes] = words.indices.to_numpy()
            at, code = at[passes[number]], code[number[passes[number]]]
            # Each word begins with the emissions of its shared symbol; its tokens are then told apart by their own numbers.
            shared = np.full(len(words.dictionary), known, np.int64)
            shared[code] = symbols[at]
            numbers = symbols.astype(np.int64)
            numbers[at] = code + len(model.emit)
            wider, total = HiddenMarkov(model.start, model.move, np.concatenate((model.emit, model.emit[shared]))), np.zeros((len(shared), len(names)))
            for part, cuts in _segments(numbers, ends):
                emitted = markov.expected_counts(wider, part, cuts).emit
                others += emitted[known: len(model.emit)]
                total += emitted[len(model.emit):]
            yield table(shared - known, words.dictionary, total)
        yield table(np.arange(SHARED), pa.nulls(SHARED, pa.binary()), others)

    return (read.select("symbols", "which", "rare").mapInArrow(run, "ending long, word binary, " + ", ".join(f"{n} double" for n in names))
            .groupBy("ending", "word").agg(*[F.sum(n).alias(n) for n in names]))


class WordShares:
    """How each shared symbol divides among its words, state by state.

    A word with ``OWN`` training tokens or more gets the share that its expected
    tokens have in each state, drawn a little towards its share over all states.
    The other words divide what remains by their counts.
    """

    def __init__(self, model: HiddenMarkov, weight: np.ndarray, by_state: DataFrame, own: DataFrame, trust: float = 50.0) -> None:
        names, self.known, self.trust = _names(len(model.start)), len(weight) - SHARED, trust
        self.model, self.weight = model, weight[self.known:]
        (self.tokens, _), (own_tokens, taken) = (self._sums(x, names) for x in (by_state.withColumn("n", F.lit(0)), own))
        left = 1 - self.share(np.arange(SHARED), taken, own_tokens)
        self.rest = HiddenMarkov(model.start, model.move, np.concatenate((model.emit[: self.known], model.emit[self.known:] * left)))
        self.log_rest = np.log10(np.maximum(self.weight - taken, 0.1))

    @staticmethod
    def _sums(words: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per state and weight of the words of each shared symbol."""
        sums = words.groupBy("ending").agg(F.sum(F.col("n") + 0.1).alias("weight"), *[F.sum(n).alias(n) for n in names]).toPandas()
        tokens, weight = np.zeros((SHARED, len(names))), np.zeros(SHARED)
        at = sums["ending"].to_numpy(np.int64)
        tokens[at], weight[at] = sums[names].to_numpy(), sums["weight"]
        return tokens, weight

    def share(self, ending: np.ndarray, weight: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """The share of words with this ``weight`` and these ``expected`` tokens per state in their shared symbols."""
        return (expected + self.trust * (weight / self.weight[ending])[:, None]) / (self.tokens[ending] + self.trust)

    def log_likelihood(self, symbols: np.ndarray, ends: np.ndarray, which: np.ndarray, sizes: np.ndarray, own: pa.Array) -> np.ndarray:
        """Log10 probabilities of texts, but for the counts of words without emissions of their own."""
        at, number = _rare_tokens(symbols, ends, which, sizes, self.known)
        found, row = own.flatten(), np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
        place = np.full(int(sizes.sum()), -1)
        place[(np.cumsum(sizes) - sizes)[row] + found.field("place").to_numpy()] = np.arange(len(found))
        place = place[number]
        has_own, ending = place >= 0, np.zeros(len(found), np.int64)
        ending[place[has_own]] = symbols[at[has_own]] - self.known
        expected = found.field("states").flatten().to_numpy().reshape(-1, len(self.model.start))
        emit = self.model.emit[self.known + ending] * self.share(ending, found.field("n").to_numpy() + 0.1, expected)
        symbols, rest = symbols.copy(), at[~has_own]
        symbols[at[has_own]] = place[has_own] + len(self.rest.emit)
        within = np.bincount(np.searchsorted(ends, rest, "right") - 1, self.log_rest[symbols[rest] - self.known], len(ends) - 1)
        return markov.log_likelihood(HiddenMarkov(self.rest.start, self.rest.move, np.concatenate((self.rest.emit, emit))), symbols, ends) - within


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", states: int = 6, rounds: int = 5) -> DataFrame:
    """Log10 probabilities of whole texts under a unigram and a hidden Markov model of the training texts.

    The models learn from the rows for which ``learns`` holds. Returns per row
    ``id_col``, ``n_tokens``, ``n_known`` (tokens whose word occurs in training),
    ``train_tokens``, ``base_score`` (unigram) and ``score`` (hidden Markov). A
    null text counts as empty and has its end as the only token. Repeated rows
    are scored each; other columns are ignored; without training texts every
    word is unknown.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = staged(count_words(source.filter("learns").select("text")), "word-counts")
    known, names = Vocabulary(counts), _names(states)
    kind = source.schema["id"].dataType.simpleString()
    read = staged(source.mapInArrow(_read_texts(known), f"id {kind}, learns boolean, n_tokens long, n_known long, base double, "
                                    "symbols binary, which binary, rare array<struct<word:binary,times:long>>")
                  .withColumn("row", F.monotonically_increasing_id()), "text-symbols")
    learned = read.filter("learns")
    model = train(learned, known, states, rounds)
    frequent = ~known.is_known() & (F.col("n") >= OWN)
    by_state = staged(word_counts_by_state(learned, model, _own_words_filter(counts.filter(frequent))), "word-states")
    own = staged(by_state.join(counts.filter(frequent), "word"), "own-words")
    shares = WordShares(model, known.weight, by_state, own)
    words = (own.select("word", "n", F.array(*names).cast("array<float>").alias("states"))
             .unionByName(counts.filter(~frequent), allowMissingColumns=True))

    # Texts meet their other words in the table: those with emissions of their own come along, of the rest only a sum.
    log_count = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)
    has_own = F.col("states").isNotNull()
    looked_up = (read.select("row", F.posexplode("rare").alias("place", "r")).select("row", "place", "r.word", "r.times").join(words, "word", "left")
                 .groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                                     F.sum(log_count).alias("more"), F.sum(F.when(has_own, 0.0).otherwise(log_count)).alias("rest"),
                                     F.collect_list(F.when(has_own, F.struct("place", "n", "states"))).alias("own")))

    def likelihood(batches):
        for batch in batches:
            (symbols, ends), (which, _) = _numbers(batch.column(0)), _numbers(batch.column(1))
            hidden = shares.log_likelihood(symbols, ends, which, batch.column(2).to_numpy(), batch.column(3))
            yield pa.record_batch([*batch.columns[4:], pa.array(hidden)], ["id", "n_tokens", "n_known", "base", "more", "rest", "hidden"])

    number = F.lit(0.0)
    scored = read.join(looked_up, "row", "left").select(
        "symbols", "which", F.size("rare").cast("long").alias("sizes"), "own", "id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), "base", F.coalesce("more", number).alias("more"),
        F.coalesce("rest", number).alias("rest")).mapInArrow(
            likelihood, f"id {kind}, n_tokens long, n_known long, base double, more double, rest double, hidden double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(known.n).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more") - F.col("n_tokens") * known.log_total).alias("base_score"),
        (F.col("hidden") + F.col("rest")).alias("score"))
