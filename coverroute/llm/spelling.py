"""Grouping spelling variants: words that differ by one letter, each led to its most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by a squared distance of at
most two. The vocabulary is cut into blocks by its counts of six groups of letters (and so by length).
Only blocks that one edit can lead to are compared, each pair of blocks once, by a matrix product that
gives all squared distances. What stays within two is compared letter by letter.

Large blocks are split, and words of other blocks stream past a part that fits in memory, so no task
holds a whole block. Nothing is left out: the blocks only spare comparisons that can't succeed.

Defined cases: null and short words are left out; words are told apart by case; a word without near
words is its own root; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import lower_ascii
from coverroute.session import materialize

#: Letters by frequency, dealt to the groups in turn; all others belong to the last group.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
GROUPS = 6
#: A block's number is the sum of its letters' group numbers, so an edit shifts it by a known amount.
GROUP_NUMBERS = np.random.default_rng(GROUPS).integers(1 << 32, size=GROUPS).tolist()
#: Shifts by which the blocks of two near words may differ, each pair of blocks in one direction.
SHIFTS = [0, *GROUP_NUMBERS, *[a - b for i, a in enumerate(GROUP_NUMBERS) for b in GROUP_NUMBERS[i + 1:]]]

#: Words of a block that are compared at once, and words they are compared with at once.
PART, STEP = 2000, 4096
#: Letters are counted by their code modulo this, which never makes near words less near.
SLOTS = 64


def words_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             least_length: int = 6) -> DataFrame:
    """(id, word): one row per run of at least ``least_length`` Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(id_column).alias("id"), F.explode(runs).alias("run")).select(
        "id", lower_ascii(F.col("run")).alias("word"))


def block_number(word: Column) -> Column:
    """The number of the block that a word belongs to."""
    length = F.length(word).cast("long")
    number, others = F.lit(0), length
    for i, factor in enumerate(GROUP_NUMBERS[:-1]):
        count = length - F.length(F.translate(word, BY_FREQUENCY[i::GROUPS], ""))
        number, others = number + count * F.lit(factor), others - count
    return number + others * F.lit(GROUP_NUMBERS[-1])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter must be inserted, deleted or replaced to get from a to b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return same < len(a) and a[same + 1:] == b[same + 1:]
    return a[same:] == b[same + 1:]


def letter_counts(words: pa.Array) -> np.ndarray:
    """One row of letter counts per word, in a type that keeps their products exact."""
    lengths = pc.utf8_length(words).to_numpy()
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    places = np.repeat(np.arange(len(words)), lengths) * SLOTS + codes % SLOTS
    counts = np.bincount(places, minlength=len(words) * SLOTS).reshape(-1, SLOTS)
    return counts.astype(np.float32 if lengths.max(initial=0) < 2000 else np.float64)


def _near_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rows of a and b with a squared distance of at most two."""
    squares = (a * a).sum(axis=1)[:, None]
    for at in range(0, len(b), STEP):
        some = b[at:at + STEP]
        distances = squares + (some * some).sum(axis=1) - 2 * (a @ some.T)
        for i, j in zip(*(x.tolist() for x in np.nonzero(distances <= 2))):
            yield i, at + j


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from rows sorted by block and part, the words of the part before its visitors."""
    part, home, home_n, counts = None, [], [], np.empty((0, SLOTS), np.float32)
    for batch in batches:
        if not len(batch):
            continue
        block, number, visits = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "part", "shift"))
        visits = visits >= 0
        words, n = batch["word"].to_pylist(), batch["n"].to_pylist()
        rows = letter_counts(batch["word"])
        change = (np.diff(block) != 0) | (np.diff(number) != 0) | (np.diff(visits) != 0)
        ends = [*(np.flatnonzero(change) + 1).tolist(), len(batch)]
        found = []
        for begin, end in zip([0, *ends[:-1]], ends):
            if part != (block[begin], number[begin]):
                part, home, home_n, counts = (block[begin], number[begin]), [], [], rows[:0]
            if not visits[begin]:
                home, home_n = home + words[begin:end], home_n + n[begin:end]
                counts = np.concatenate([counts, rows[begin:end]])
                continue
            own = batch["shift"][begin:end].to_pylist()
            for i, j in _near_pairs(counts, rows[begin:end]):
                a, b = home[i], words[begin + j]
                # Words of one block visit each other; one of the two directions is enough.
                if (own[j] or a < b) and one_edit_apart(a, b):
                    found += [(a, home_n[i], b, n[begin + j]), (b, n[begin + j], a, home_n[i])]
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)], ["word", "n", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words one edit apart, in both directions, for a table of
    distinct words with their counts n."""
    words = vocabulary.select("word", "n", block_number(F.col("word")).alias("block"))
    blocks = words.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    home = words.join(blocks, "block").select(
        "block", F.pmod(F.xxhash64("word"), "parts").alias("part"), F.lit(-1).alias("shift"), "word", "n")
    shifts = F.posexplode(F.array(*[F.lit(s).cast("long") for s in SHIFTS])).alias("shift", "by")
    visitors = words.select("word", "n", "block", shifts).withColumn("block", F.col("block") + F.col("by"))
    visitors = visitors.join(blocks, "block").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "shift", "word", "n")
    tasks = home.unionByName(visitors).repartition("block", "part").sortWithinPartitions("block", "part", "shift")
    return tasks.mapInArrow(_compare, "word string, n long, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins at a word ends. Every round doubles the
    steps taken; chains are short, as counts grow by a factor with each step."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Spelling variants in a table with one row per occurrence of a ``word``.

    Returns one row per word of at least ``least_length`` letters and ``least_count`` occurrences (n):
    ``n_near``, its near words; ``form``, the most frequent of them if it is at least ``factor`` times
    as frequent (ties: the smallest), with its count ``form_n``; and ``root``, the end of the chain of
    forms.
    """
    vocabulary = materialize(words.filter(F.length("word") >= least_length).groupBy("word")
                             .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= factor * F.col("n")
    known = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.order")).alias("form_n")))
    roots = follow_forms(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
