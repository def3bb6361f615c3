"""Similarity join of documents on word shingles: who shares at least a given part of his
shingles with whom, as connected groups.

Finding the partners of a document is a T-occurrence problem on the inverted lists of its
shingles: a partner must occur in at least T of them. Following DivideSkip, only the short lists
are merged and the long ones are merely probed for the candidates that the short ones bring up.

1. Documents with the same shingle set become one node.
2. Of each set only a part in a common (hash) order is listed, large enough that two linked sets
   have at least k of the listed shingles in common. Most sets share too few shingles with any
   other and are out after counting; the counting packs shingles into arrays.
3. For the rest, the k - 1 longest lists of each set are set aside; linked sets still meet in one
   of the short lists that remain. Of lists with the same members one is kept.
4. Near copies nearly always share some of their first few shingles, so each set is compared with one
   member of these few lists. That joins most groups, and lists whose members are all in one group
   are done with. Each short list that is left compares its members with a few of them, then all pairs
   that still stand in a common list without being in one group are compared, so no link is lost.
   Sizes and a summary of 512 parity bits rule out nearly all pairs that can't be linked before any
   set is looked at.
5. A comparison looks up one whole set in the other by binary search.

Defined cases: a null or empty text has no shingles and no links; repeated rows and rows with
equal sets are linked; a null id never is the id of a group that has another; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.components import connected_components
from coverroute.llm.rows import pack, unpack
from coverroute.llm.shingles import mix, shingle_sets
from coverroute.session import materialize

#: Listed shingles counted in one task, about.
SHINGLES_PER_BUCKET = 2_000_000
#: Shingles of each set by which groups are joined before the short lists are gone through.
EARLY = 4
#: Members of each list that all others are compared with first.
HEADS = 4
#: Size of the summary of a set that rules out most pairs without a look at the sets.
PARITY_BITS = 512
#: Bits of the table that tells which texts are compared; 4 MB at any number of texts.
TABLE_BITS = 1 << 25
#: Stands for "several sets of this batch" where a set is expected.
SEVERAL = 0


def needed(n, percent: int):
    """How many of its n shingles a set must share with any partner."""
    return (percent * n + 99) // 100


def spare(n):
    """k: listed shingles that two linked sets are sure to share."""
    return np.maximum(1, n // 4)


def set_key(shingles: np.ndarray) -> int:
    """64-bit identity of a set; never ``SEVERAL``."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64) >> np.uint64(1)) + 1


def _summaries(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s)) for s in shingle_sets(batch["text"], size)]
            n, key = np.array(sets, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n), pa.array(key)], ["id", "n", "key"])
    return run


def _listed(size: int, percent: int, buckets: int):
    """Pack the listed shingles of a batch by bucket. A shingle that several sets of the batch
    hold is sent once; for these sets it counts as shared on the spot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, keys = [], []
            for s in shingle_sets(batch["text"], size):
                n = len(s)
                if n and (key := set_key(s)) not in keys[-1:]:
                    parts.append(s[:n - needed(n, percent) + int(spare(n))])
                    keys.append(key)
            if not parts:
                continue
            shingle = np.concatenate(parts)
            key = np.repeat(np.array(keys, np.int64), [len(p) for p in parts])
            order = np.lexsort((key, shingle))
            shingle, key = shingle[order], key[order]
            once = np.ones(len(key), bool)  # drop copies of a set
            once[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])
            shingle, key = shingle[once], key[once]
            first = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            count = np.diff(np.r_[first, len(shingle)])
            several, counts = np.unique(key[np.repeat(count > 1, count)], return_counts=True)
            shingle, key = shingle[first], np.where(count > 1, SEVERAL, key[first])
            bucket = (shingle >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            rows = [(b, shingle[i:j].astype(np.uint32).tobytes(), key[i:j].tobytes(), None, None)
                    for b, (i, j) in enumerate(zip(ends[:-1], ends[1:])) if j > i]
            rows.append((int(keys[0] % buckets), None, None, several.tobytes(), counts.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                ["bucket", "shingles", "keys", "known", "counts"])
    return run


def _count_shared(group: pa.Table) -> pa.Table:
    """Per set, how many shingles of this bucket another set lists too."""
    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(x for x in group[name].to_pylist() if x), kind)

    shingle, key = joined("shingles", np.uint32), joined("keys", np.int64)
    order = np.lexsort((key, shingle))
    shingle, key = shingle[order], key[order]
    first = np.r_[True, shingle[1:] != shingle[:-1]][:len(shingle)]
    starts = np.flatnonzero(first)
    ends = np.r_[starts[1:], len(key)].astype(np.int64)[:len(starts)]
    shared = np.repeat(key[starts] != key[ends - 1], ends - starts) & (key != SEVERAL)
    once = np.r_[True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])][:len(key)]
    sets, counts = np.unique(key[shared & once], return_counts=True)
    return pa.table({"key": np.r_[sets, joined("known", np.int64)],
                     "shared": np.r_[counts, joined("counts", np.int64)].astype(np.int64)})


def _place(column: str) -> Column:
    """The bit that stands for a value, from 1."""
    return F.pmod(F.xxhash64(column), F.lit(TABLE_BITS)) + 1


def _bit_table(values: DataFrame, column: str) -> np.ndarray:
    """A table with the bits of all values set. It is small enough for every task, so rows can be left
    out where they are read; the few others that share a bit with a value must be sorted out later."""
    rows = (values.select(_place(column).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    table = np.zeros((TABLE_BITS // (1 << 15), 1 << 12), np.uint8)
    for part, bits in rows:
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _whole_sets(size: int, table: Broadcast):
    """The sets of all texts whose ``place`` is in the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy() - 1
            batch = batch.filter(pa.array((table.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for at in range(0, len(batch), 500):
                sets = list(shingle_sets(batch["text"].slice(at, 500), size))
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
                parity = [np.packbits(np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64),
                                                  minlength=PARITY_BITS) % 2 == 1).view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in sets], pa.int64()), pa.array(np.diff(ends).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                     pa.array(parity, pa.list_(pa.int64()))], ["key", "n", "shingles", "parity"])
    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def sets(name: str) -> list[np.ndarray]:
                column = batch[name]
                values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
                ends = column.offsets.to_numpy()
                return [values[i:j] for i, j in zip(ends[:-1], ends[1:])]

            link = []
            for x, y in zip(sets("set_a"), sets("set_b")):
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[place] == x).sum())
                link.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(link))
    return run


def _shared_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, key, n, short, early): the listed shingles of each set that another set lists too.
    ``short`` are all but the k - 1 longest lists, where k is the least that any partner of the set
    guarantees; ``early`` are the first few in the common order. Other lists are left out."""
    n = F.col("n")
    need = F.floor((percent * n + 99) / 100)
    listed = n - need + F.greatest(F.lit(1), F.floor(n / 4))
    postings = sets.select("key", "n", F.explode(F.slice("shingles", F.lit(1), listed.cast("int"))).alias("shingle"))
    lengths = postings.groupBy("shingle").count().filter("count > 1")
    aside = F.greatest(F.lit(1), F.floor(need / 4)) - 1
    of_set = Window.partitionBy("key")
    return (postings.join(lengths, "shingle")
            .withColumn("short", F.row_number().over(of_set.orderBy(F.desc("count"), "shingle")) > aside)
            .withColumn("early", F.row_number().over(of_set.orderBy("shingle")) <= EARLY)
            .filter("short OR early").select("shingle", "key", "n", "short", "early"))


def _group_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(key, root): groups of linked sets."""

    def compare(pairs: DataFrame) -> DataFrame:
        whole = sets.select("key", "shingles")
        pairs = pairs.select(F.least("key", "key_b").alias("a"), F.greatest("key", "key_b").alias("b")).distinct()
        pairs = (pairs.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b")
                 .select("a", "b", "set_a", "set_b"))
        return materialize(pairs.mapInArrow(_linked(percent), "a long, b long"))

    lists = materialize(_shared_lists(sets, percent))
    first = compare(_first_pairs(lists.filter("early"), sets, percent))
    short = lists.filter("short").select("shingle", "key", "n", F.col("key").alias("root"))
    short = materialize(_different_lists(short))
    lists = materialize(_regroup(short, first).join(sets.select("key", "parity"), "key"))

    one = F.struct("key", "n", "parity", "root")
    heads = lists.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min_by(one, F.xxhash64("key", F.lit(i))) for i in range(HEADS)])).alias("heads"))
    heads = heads.select("shingle", F.inline("heads"))
    second = compare(_apart(lists, heads, percent))
    lists = materialize(_regroup(lists, second))
    rest = compare(_apart(_outside_main_group(lists), lists, percent))
    return connected_components(first.unionByName(second).unionByName(rest))


def _different_lists(lists: DataFrame) -> DataFrame:
    """One of all lists with the same members, and no list with a single one. A passage that some texts
    share makes a list per shingle, all with these texts as members."""
    members = lists.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("size"), *[F.bit_xor(F.xxhash64("key", F.lit(i))).alias(f"hash_{i}") for i in range(2)])
    one = members.filter("size > 1").groupBy("size", "hash_0", "hash_1").agg(F.min("shingle").alias("shingle"))
    return lists.join(one.select("shingle"), "shingle", "left_semi")


def _outside_main_group(lists: DataFrame) -> DataFrame:
    """The members of each list that aren't in its most frequent group. Of any two members in different
    groups, one is among them, so a list needn't be paired with all of itself."""
    groups = lists.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("size"))
    main = groups.groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("main"))
    return lists.join(main, "shingle").filter("root != main").drop("main")


def _may_link(percent: int) -> Column:
    """Whether two sets may be linked by their sizes and parity bits. Every shingle that only one set
    has flips one parity bit, so the bits that differ never outnumber the shingles that differ."""
    differ = sum((F.bit_count(F.get("parity", i).bitwiseXOR(F.get("parity_b", i))) for i in range(PARITY_BITS // 64)),
                 F.lit(0))
    return ((100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
            & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("n_b"))))


def _first_pairs(early: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set with the smallest key of each of its early lists: a few pairs per set at most, so
    their summaries are looked up instead of being carried in the lists."""
    least = early.groupBy("shingle").agg(F.min("key").alias("key_b"))
    pairs = early.join(least, "shingle").filter("key > key_b").select("key", "key_b").distinct()
    summary = sets.select("key", "n", "parity")
    return pairs.join(summary, "key").join(summary.toDF("key_b", "n_b", "parity_b"), "key_b").filter(_may_link(percent))


def _apart(lists: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in a list, are not known to be in one group, and may be linked."""
    other = others.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("key", "n", "parity", "root")])
    return lists.join(other, "shingle").filter((F.col("root") != F.col("root_b")) & _may_link(percent))


def _regroup(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Linked groups get one root. Lists whose members all have one root are done with and left
    out."""
    roots = lists.select("key", "root").distinct()
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    merged = connected_components(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = lists.join(merged.toDF("root", "to"), "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")
    still_open = moved.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    return moved.join(still_open.filter("least < most").select("shingle"), "shingle", "left_semi")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) per row: the number of distinct shingles of ``size`` words,
    and the smallest id that can be reached over links, the row's own included. Two documents are
    linked if they share at least ``percent`` percent of their joint shingles."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    members = materialize(texts.mapInArrow(_summaries(size), f"id {id_type}, n long, key long"))
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(64, total // (2 * SHINGLES_PER_BUCKET))

    counted = (texts.mapInArrow(_listed(size, percent, buckets), "bucket int, shingles binary, "
                                "keys binary, known binary, counts binary")
               .groupBy("bucket").applyInArrow(_count_shared, "key long, shared long")
               .groupBy("key").agg(F.sum("shared").alias("shared")))
    least = F.greatest(F.lit(1), F.floor(F.floor((percent * F.col("n") + 99) / 100) / 4))
    nodes = members.filter("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    active = materialize(nodes.join(counted, "key").filter(F.col("shared") >= least).select("id", "key"))
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(active, "id"))
    sets = materialize(
        texts.select("text", _place("id").alias("place"))
        .mapInArrow(_whole_sets(size, table), "key long, n long, shingles array<long>, parity array<long>")
        .join(active.select("key"), "key", "left_semi").dropDuplicates(["key"]))

    groups = materialize(_group_sets(sets, percent))
    rooted = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    smallest = rooted.filter("n > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = 5, percent: int = 75) -> DataFrame:
    """The documents with the smallest id of each group; documents without words stay."""
    groups = similar_groups(docs, id_column, text_column, size, percent)
    stays = groups.filter(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    rows = pack(docs, own=F.col(id_column))
    return unpack(rows.join(stays, F.col("own").eqNullSafe(F.col("id")), "left_semi"), docs)
