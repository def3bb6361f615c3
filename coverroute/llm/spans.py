"""Regular-expression matches with their places in the text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:long,end:long>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it, such as running sums. Every round doubles how
    far a value reaches back, so the work grows with n log n."""
    steps = F.array(*[F.lit(1 << k) for k in range(31)])  # an array holds fewer than 2 ** 31 values

    def reach(found: Column, step: Column) -> Column:
        return F.transform(found, lambda x, i: F.when(i >= step, combine(F.get(found, i - step), x)).otherwise(x))

    return let(values, lambda all_: F.aggregate(F.filter(steps, lambda s: s < F.size(all_)), all_, reach))


def find_all(text: Column, pattern: str, group: int = 0, sign: str = "") -> Column:
    """The leftmost non-overlapping matches as structs of ``start`` and ``end`` (code points, end
    exclusive), ``match``, the captured ``value`` and the text ``before`` it since the last match. A
    match must not be empty. Texts without ``sign``, which every match must contain, are not searched."""
    none = F.array().cast("array<struct<start:long,end:long,match:string,value:string,before:string>>")

    def place(before: Column) -> Column:
        groups = {"match": 0, "value": group} if group else {"match": 0}
        found = F.arrays_zip(before.alias("before"), *[
            F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(name) for name, g in groups.items()])
        # The piece after the last match has no match of its own.
        return let(F.filter(found, lambda x: x["match"].isNotNull()), locate)

    def locate(found: Column) -> Column:
        lengths = F.transform(found, lambda x: (F.length(x["before"]) + F.length(x["match"])).cast("long"))
        return F.zip_with(found, running(lengths, lambda a, b: a + b), lambda x, end: F.struct(
            (end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"),
            x["value" if group else "match"].alias("value"), x["before"].alias("before")))

    found = F.contains(text, F.lit(sign)) & text.rlike(pattern) if sign else text.rlike(pattern)
    return F.when(found, let(F.split(text, pattern, -1), place)).otherwise(none)


def overlaps(spans: Column, others: Column) -> Column:
    """For each span, in order of start and apart from each other, whether it overlaps one of the
    others. Both kinds are sorted together: a span is hit by an earlier one that ends after its start, or
    by a later one that starts before its end."""

    def parts(spans: Column, other: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(other).alias("other")))

    def check(both: Column) -> Column:
        ends = F.transform(both, lambda x: F.when(x["other"], x["end"]).otherwise(F.lit(-1).cast("long")))
        starts = F.transform(F.reverse(both), lambda x: F.when(x["other"], x["start"]).otherwise(
            F.lit(2**62).cast("long")))
        return let(F.arrays_zip(both.alias("span"), running(ends, F.greatest).alias("last_end"),
                                F.reverse(running(starts, F.least)).alias("next_start")), lambda all_: F.transform(
            F.filter(all_, lambda x: ~x["span"]["other"]),
            lambda x: (x["last_end"] > x["span"]["start"]) | (x["next_start"] < x["span"]["end"])))

    return F.when(F.size(others) == 0, F.transform(spans, lambda s: F.lit(False))).otherwise(
        let(F.array_sort(F.concat(parts(spans, False), parts(others, True))), check))


def as_kind(kind: str, spans: Column) -> Column:
    """The spans without their texts, labelled."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def listed(spans: Column, kinds: list[str], by_kind_first: bool = False) -> Column:
    """``kind:start:end``, comma-joined, by start and then kind, or by kind and then start."""
    order = F.array(*[F.lit(k) for k in kinds])

    def key(s: Column) -> Column:
        rank = F.array_position(order, s["kind"])
        first, second = (rank, s["start"]) if by_kind_first else (s["start"], rank)
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("end"), s.alias("span"))

    return F.array_join(F.transform(F.array_sort(F.transform(spans, key)), lambda x: F.concat_ws(
        ":", x["span"]["kind"], x["span"]["start"], x["span"]["end"])), ",")
