"""Fill-in-the-middle training texts: cut a text into prefix, middle and suffix and reorder them, so
that a left-to-right model learns to write what belongs between two given parts.

A text is cut between units: words (runs of A-Z and a-z) and single other characters. Every byte has
one of four classes, and a wavelet matrix over the classes of many texts at once tells how many units
or characters start before any place. A cut after k units is found by bisection on these counts, so
no list of units is ever built.

The cuts and the order of the parts follow from the id alone, so a rerun gives the same texts, and
``restore_text`` gives back the exact text.

Defined cases: a null text counts as empty; an empty text and one that contains a marker stay plain; a
null id counts as an empty id; rows with equal ids draw the same numbers; an empty table gives an empty
result. An input column named like an added one is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of bytes: later bytes of a character, later letters of a word, and the first bytes of units.
CONTINUES, IN_WORD, WORD, OTHER = range(4)
#: Texts are indexed together up to about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 22


class WaveletMatrix:
    """Counts of every symbol before any place of a sequence of symbols below ``2 ** levels``.

    Each level keeps one bit of every symbol, 64 to a word, with the number of ones before each word.
    Symbols with a 0 go before those with a 1 on the next level.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        self.planes = []
        for level in reversed(range(levels)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 * 8 + 8, np.uint8)
            packed[:(len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.planes.append((level, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        begin = np.zeros(1, np.int64)
        for level, words, before, zeros in self.planes:
            def ones(at: np.ndarray) -> np.ndarray:
                word, bit = at >> 6, (at & 63).astype(np.uint64)
                return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            if symbol >> level & 1:
                begin, places = zeros + ones(begin), zeros + ones(places)
            else:
                begin, places = begin - ones(begin), places - ones(places)
        return places - begin


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of joined UTF-8 texts that begin at ``starts``."""
    letter = (data | 32) - np.uint8(ord("a")) < 26
    classes = np.where(letter, WORD, np.where(data & 0xC0 == 0x80, CONTINUES, OTHER)).astype(np.uint8)
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    inside[starts[starts < len(data)]] = False
    classes[inside] = IN_WORD
    return classes


def _cut(data: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray):
    """Units of each text, and the characters before its first and between its two cuts."""
    starts = np.r_[0, ends[:-1]]
    index = WaveletMatrix(byte_classes(data, starts), 2)

    def units(at: np.ndarray) -> np.ndarray:
        return index.rank(WORD, at) + index.rank(OTHER, at)

    def characters(at: np.ndarray) -> np.ndarray:
        return at - index.rank(CONTINUES, at)

    base = units(starts)
    n = units(ends) - base

    def place_after(count: np.ndarray) -> np.ndarray:
        """The last place with no more than ``count`` units of the text before it."""
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = units(half) - base <= count
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low

    a, b = a % (n + 1), b % (n + 1)
    first, second = characters(place_after(np.minimum(a, b))), characters(place_after(np.maximum(a, b)))
    return n, first - characters(starts), second - first


def cut_batch(texts: pa.Array, a: np.ndarray, b: np.ndarray) -> pa.StructArray:
    """``units``, ``prefix`` and ``middle`` (characters) of every text. With n units, the two cuts
    come after a % (n + 1) and b % (n + 1) of them. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    parts, at = [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        parts.append(_cut(data[offsets[at]:offsets[upto]], offsets[at + 1:upto + 1] - offsets[at],
                          a[at:upto], b[at:upto]))
        at = upto
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "prefix", "middle"])


def cuts(text: Column, a: Column, b: Column) -> Column:
    """``cut_batch`` of a text column."""

    @F.arrow_udf("struct<units:long,prefix:long,middle:long>")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        return cut_batch(texts, a.to_numpy(), b.to_numpy())

    return cut(text, a, b)


def draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
              percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every row with ``units`` of its text, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged. ``psm`` puts them as prefix, suffix, middle; of these,
    ``suffix_first_percent`` become ``spm``: suffix, prefix, middle. The others are ``plain``: the
    output is the text itself, and the lengths of its parts are null.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    a, b, chance, order = draws(id_column, seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    rows = pack(docs, text=text, cut=cuts(text, a, b), form=(
        F.when((text == "") | marked | (chance % 100 >= percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm")))
    first, middle = (F.col(f"cut.{c}").cast("int") for c in ("prefix", "middle"))
    prefix = F.substring("text", F.lit(1), first)
    between = F.substring("text", first + 1, middle)
    suffix = F.substring("text", first + middle + 1, F.length("text"))
    parts = {"psm": [F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), between],
             "spm": [F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), between]}
    output = F.col("text")
    for form, pieces in parts.items():
        output = F.when(F.col("form") == form, F.concat(*pieces)).otherwise(output)
    whole = F.col("form") == "plain"
    return unpack(rows.withColumns({
        "units": F.col("cut.units"), "output": output,
        "prefix_chars": F.when(~whole, F.col("cut.prefix")),
        "middle_chars": F.when(~whole, F.col("cut.middle"))}),
        docs, "units", "form", "prefix_chars", "middle_chars", "output")


def restore_text(output: Column, form: Column) -> Column:
    """The text that a rearranged output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
            .otherwise(output))
