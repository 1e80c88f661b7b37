"""Token ids of whole texts, with a memory of the pieces that texts share.

Byte-level vocabularies split a text at white space and punctuation before they
merge bytes, so a text can be cut at such places and its pieces be encoded one
by one. Each distinct piece of a block of texts goes through the tokenizer once;
the ids of the texts are then gathered from those of their pieces. The result is
that of encoding every text by itself, several times faster.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text worked on at once, and distinct pieces remembered by a worker process.
BLOCK_BYTES, MEMORY = 1 << 21, 300_000
#: Strings given to the tokenizer in one call, and pieces joined to one string.
BATCH, JOINED = 4096, 64

# Kinds of bytes: part of a longer character or of none of these, white space to cut at, other white space or
# separator, letter, mark.
OTHER, BREAK, BLANK, LETTER, MARK = range(5)
_KIND = np.array([BREAK if c in (10, 32) else BLANK if 9 <= c <= 13 or 28 <= c <= 31 else
                  OTHER if c > 126 or chr(c).isdigit() else LETTER if chr(c).isalpha() else MARK for c in range(256)], np.uint8)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, at a space or line feed after a visible character, and at a mark after a letter."""
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (after == BREAK) & (before != BREAK) & (before != BLANK) | (after == MARK) & (before == LETTER)
    # Longer white-space characters end in bytes of the kind OTHER; don't cut after what may be one.
    at = np.flatnonzero(cut[:-1] & np.concatenate(([False], before == OTHER)))
    at = at[at >= 3]
    wide = (data[at - 2] == 0xC2) & np.isin(data[at - 1], (0x85, 0xA0)) | np.isin(data[at - 3], (0xE1, 0xE2, 0xE3))
    cut[at[wide]] = False
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes columns of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                       and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding"))
        self.special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for: a byte-level vocabulary writes every byte as one character.
        self.width = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        self.width[list(vocabulary.values())] = list(map(len, vocabulary))
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code).type
        self.memory: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(texts), BATCH):  # the tokenizer's own results are many times larger than the ids
            out += [array(self.code, x.ids).tobytes()
                    for x in self.tokenizer.encode_batch_fast(texts[at: at + BATCH], add_special_tokens=False)]
        return out

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece; those that begin with a space go through the tokenizer side by side in longer strings.

        No token reaches across a space that follows a visible character, so
        the bytes that the ids stand for tell where each piece ends.
        """
        texts = [p.decode() for p in pieces]
        spaced = [i for i, t in enumerate(texts) if t[0] == " " and not t[-1].isspace()] if not any(b" " in s for s in self.special) else []
        out: list[bytes | None] = [None] * len(pieces)
        for at in range(0, len(spaced), BATCH):
            groups = [spaced[i: i + JOINED] for i in range(at, min(at + BATCH, len(spaced)), JOINED)]
            for group, ids in zip(groups, self._ids(["".join([texts[i] for i in g]) for g in groups]), strict=True):
                reached = np.cumsum(self.width[np.frombuffer(ids, self.dtype)])
                ends = np.cumsum([len(pieces[i]) for i in group])
                last = np.searchsorted(reached, ends)
                if last[-1] == len(reached) - 1 and (reached[last] == ends).all():
                    cuts = [0, *((last + 1) * self.dtype().itemsize).tolist()]
                    for i, a, b in zip(group, cuts[:-1], cuts[1:], strict=True):
                        out[i] = ids[a:b]
        alone = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(alone, self._ids([texts[i] for i in alone]), strict=True):
            out[i] = ids
        return out

    def _remembered(self, pieces: list[bytes]) -> list[bytes]:
        found = list(map(self.memory.get, pieces))
        new = [i for i, x in enumerate(found) if x is None]
        ids = self._piece_ids([pieces[i] for i in new])
        for i, x in zip(new, ids, strict=True):
            found[i] = x
        if len(self.memory) + len(new) > MEMORY:
            # The pieces of these texts include the frequent ones, which would only have to be encoded again.
            self.memory = dict(zip(pieces, found, strict=True))
        else:
            self.memory.update((pieces[i], found[i]) for i in new)
        return found

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        if not self.splits or any(s in raw for s in self.special):
            parts = self._ids([raw[i:j].decode() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
            ends = np.cumsum([0, *map(len, parts)]) // self.dtype().itemsize
            return np.frombuffer(b"".join(parts), self.dtype), ends
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(offsets), np.int64)
        starts = _piece_starts(data, offsets)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(raw)])
        coded = pieces.dictionary_encode()
        which = coded.indices.to_numpy()
        found = self._remembered(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype().itemsize
        first = np.cumsum(sizes) - sizes
        ids, sizes = np.frombuffer(b"".join(found), self.dtype), sizes[which]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat((first[which] - ends[:-1]).astype(np.int32), sizes)
        at += np.arange(len(at), dtype=np.int32)
        return ids[at], ends[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array):
        """Yield ``(ids, ends)`` per block of texts: all ids of the block, and where each text begins and the last ends.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            yield self._block(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
            at = to


@cache
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept from task to task.

    Spark runs a task per core, so the tokenizer's own threads would only add memory and waiting.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def encoded_texts(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, make, schema: str) -> DataFrame:
    """Encode every text, append ``end_id``, and pass batches to ``make(id, ids)``.

    ``id`` is the Arrow column of the batch's ids and ``ids`` a list with one
    numpy array of token ids per row. ``make`` returns a record batch of ``schema``.
    """
    def run(batches):
        coder = encoder(tokenizer)
        end = np.array([end_id], coder.dtype)
        for batch in batches:
            at = 0
            for ids, ends in coder.encode(batch.column(1)):
                texts = [np.concatenate((ids[i:j], end)) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield make(batch.column(0).slice(at, len(texts)), texts)
                at += len(texts)
            # Arrow keeps what it no longer needs, which adds up over the workers of an executor.
            pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
