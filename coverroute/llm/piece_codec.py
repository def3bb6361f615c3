"""Encoding texts into SentencePiece ids, and back.

The ids equal those of the SentencePiece library for byte-pair models with byte fallback. No piece
of such a model reaches over the start of a word, so every distinct marked word (spaces written as
"▁", kept with the word they precede) is encoded once per batch.

Words are encoded by a Viterbi pass: for each prefix of a word the pass keeps the piece that ends
the prefix's best encoding, found from the states of shorter prefixes. In a byte-pair model the
encoding of a prefix is itself a prefix of the encoding, and a piece may follow another exactly if
the two alone would not be merged differently; so the state of a prefix does not depend on what
comes after it. The distinct words are sorted and walked like a trie, depth first: a word starts
from the states it shares with the word before it.

Defined cases: null stays null in both directions; an empty text has no ids; "▁" in a text counts
as a space; ids that are not valid UTF-8 together decode to the replacement character; control ids
decode to nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: Texts are encoded in slices of about this many bytes, which bounds memory; larger slices share
#: more words.
SLICE_BYTES = 4 << 20
WORDS_PER_STEP = 200_000
#: Pairs of pieces that a task remembers; they take about 150 bytes each.
KNOWN_PAIRS = 500_000


@dataclass
class PieceModel:
    """The pieces of a byte-pair model: ids, merge scores, the ids of single bytes, and the bytes
    that each id stands for."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    contents: list[bytes]
    fits: dict[tuple[str, str], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file on the driver; tasks get the pieces, not the path."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, contents = {}, {}, [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids.append(i)
                contents.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                contents.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                contents.append(piece.replace(MARK, " ").encode())
                if MARK in piece.lstrip(MARK) or "\n" in piece:
                    raise ValueError(f"a piece reaches over the start of a word: {piece!r}")
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        return cls(ids, scores, byte_ids, contents)

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging by its definition: the best-scored neighbours first, then leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays as it is after ``before`` (or at the start)."""
        known = self.fits.get((before, piece))
        if known is None:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            known = self.merge(before + piece) == ([before, piece] if before else [piece])
            self.fits[sys.intern(before), sys.intern(piece)] = known
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct marked words, in the order given; fastest when sorted."""
        longest, scores, ids = max(map(len, self.scores)), self.scores, self.ids
        last, previous, out = [""], "", []  # last[i] ends the encoding of the first i characters
        for word in words:
            n = len(word)
            i = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                i += 1
            del last[i + 1:]
            for end in range(i + 1, n + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if (piece in scores or start == end - 1) and self.follows(last[start], piece):
                        last.append(piece)
                        break
            found, end = [], n
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            found.reverse()
            out.append(found)
            previous = word
        return out


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + count]`` one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of bounded size; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.searchsorted(sizes, np.arange(SLICE_BYTES, sizes[-1] if len(sizes) else 0, SLICE_BYTES))
    bounds = np.unique(np.r_[0, cuts, len(texts)])
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield texts.slice(a, b - a)


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Ids of every text."""
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32()))] + [
        _encode_slice(model, some) for some in text_slices(texts)])


def _encode_slice(model: PieceModel, texts: pa.Array) -> pa.Array:
    nulls = np.asarray(texts.is_null())
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    base, offsets = offsets[0], offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[base:base + offsets[-1]]

    # A word starts at a text, at the first of its spaces, and on both sides of a line break.
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    starts[offsets] = True
    places = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy().copy()
    distinct = [w.replace(" ", MARK) for w in coded.dictionary.to_pylist()]

    # The first word of a text gets a mark of its own.
    filled = np.flatnonzero(np.diff(offsets))
    first = np.searchsorted(places, offsets[filled])
    opening = {c: len(distinct) + i for i, c in enumerate(dict.fromkeys(code[first].tolist()))}
    distinct += [MARK + distinct[c] for c in opening]
    code[first] = [opening[c] for c in code[first].tolist()]

    order = sorted(range(len(distinct)), key=distinct.__getitem__)
    found = model.encode_words([distinct[i] for i in order])
    counts = np.zeros(len(distinct), np.int64)
    counts[order] = [len(f) for f in found]
    begins = np.zeros(len(distinct), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    ids = np.fromiter((i for f in found for i in f), np.int32, int(counts.sum()))

    ends = np.searchsorted(places, offsets)
    parts = []
    for at in range(0, len(code), WORDS_PER_STEP):
        some = code[at:at + WORDS_PER_STEP]
        parts.append(_gather(ids, begins[some], counts[some]))
    totals = np.r_[0, np.cumsum(counts[code])][ends]
    return pa.ListArray.from_arrays(
        pa.array(np.asarray(totals, np.int32), mask=np.r_[nulls, False]),
        pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def decode_batch(model: PieceModel, ids: pa.Array) -> pa.Array:
    """The text of every list of ids."""
    sizes = np.array([len(c) for c in model.contents], np.int64)
    contents, begins = np.frombuffer(b"".join(model.contents), np.uint8), np.cumsum(sizes) - sizes
    out = []
    for row in ids:
        if not row.is_valid:
            out.append(None)
            continue
        some = row.values.to_numpy(zero_copy_only=False).astype(np.int64)
        text = _gather(contents, begins[some], sizes[some]).tobytes().decode("utf-8", "replace")
        out.append(text.removeprefix(" "))
    return pa.array(out, pa.string())


def encode_in_slices(model: PieceModel, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Ids of every text, handed on slice by slice: the ids of a whole batch never are in memory
    together, and what a slice took is given back before the next one."""
    for texts in batches:
        for some in text_slices(texts):
            yield _encode_slice(model, some)
            pa.default_memory_pool().release_unused()


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """The ids of a text column."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_in_slices(model, batches)

    return encode(text)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text of a column of ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(model, ids)

    return decode(ids)


def code_both_ways(text: Column, model: PieceModel) -> Column:
    """Struct of the ``ids`` of a text and whether they decode to it (``restored``), encoding once."""

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def code(texts: pa.Array) -> pa.Array:
        ids = encode_batch(model, texts)
        same = pc.equal(decode_batch(model, ids), texts.cast(pa.string()))
        return pa.StructArray.from_arrays([ids, pc.coalesce(same, texts.is_null())], ["ids", "restored"])

    return code(text)
