"""Finding personal data: known forms, and identifiers that stand where known ones stand.

Mail addresses, IP addresses, payment card and phone numbers are recognised by form. They are also
the seeds of a bootstrap. The two words before a seed are a lexical pattern ("write to _"), and so is
a single word that begins the line, as labels in forms do ("Phone: _"). Patterns
and the strings they introduce form a graph: a pattern is trusted as far as its strings are known
identifiers, and a string as far as the patterns that introduce it are trusted. After some rounds,
strings with a digit that only trusted patterns introduce are reported too, so identifiers without
a known form are found from their context.

Defined cases: a null text counts as empty; repeated rows support a pattern only once, as distinct
strings count; rows repeating an id are scanned together for contextual finds; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack
from coverroute.llm.spans import SPAN, as_kind, find_all, let, overlaps
from coverroute.session import materialize

KINDS = ["email", "ip", "card", "phone", "context"]

#: Possessive repeats keep the search linear; a match may begin where the last one ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Begins with a digit that follows no other one. The digit is tried first, as most signs are none.
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
#: Numbers of fewer than 13 digits are no cards.
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Strings that may be identifiers: at least five signs, one of them a digit.
STRING = r"(?<!\S)(?=\S*[0-9])\S{5,}+"
#: The two words before a string on its line, or the only one if it begins the line. The search begins at
#: the end, as the text before a string may be long.
BEFORE = (r"(?s).*(?:[\x0A-\x0D][\x20\x09]*+|(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]++[\x20\x09]++[^\x20\x09-\x0D]))"
          r"([^\x20\x09-\x0D]++(?:[\x20\x09]++[^\x20\x09-\x0D]++)?+)[\x20\x09]++\z")


def has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of payment cards, for a string of digits."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                   d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def known_forms(text: Column) -> Column:
    """Spans of the four known forms. Only texts with a digit are searched for numbers."""
    cards = F.filter(find_all(text, CARD), lambda m: F.when(
        F.length(digits(m["match"])).between(13, 19), passes_luhn(digits(m["match"]))).otherwise(False))
    phones = F.filter(find_all(text, PHONE, sign="+"), lambda m: F.length(digits(m["match"])).between(9, 15))
    ips = F.filter(find_all(text, IP), lambda m: m["match"].rlike(IP_PARTS))
    numbers = F.concat(as_kind("ip", ips), as_kind("card", cards), as_kind("phone", phones))
    return F.concat(as_kind("email", find_all(text, EMAIL, sign="@")),
                    F.when(has_digit(text), numbers).otherwise(F.array().cast(f"array<{SPAN}>")))


def strings_in_context(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, start, end, string, pattern, seed): strings with a digit, the one or two words before
    them that are their pattern, and whether they lie in a span of a known form. A pattern of one
    word always begins its line."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.filter(has_digit(text)).select(
        F.col(id_column).alias("id"), text.alias("text"), known_forms(text).alias("known"))

    def context(all_: Column, m: Column, i: Column) -> Column:
        """The text before a string, back to the last string but one: two words at least, or all there
        is. The start of the text begins a line, too."""
        last = F.get(all_, i - 1)
        return F.concat(F.when(i <= 1, "\n").otherwise(F.get(all_, i - 2)["match"]),
                        F.coalesce(F.concat(last["before"], last["match"]), F.lit("")), m["before"])

    def describe(all_: Column) -> Column:
        return let(overlaps(all_, F.col("known")), lambda seeds: F.transform(all_, lambda m, i: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("string"),
            F.lower(F.regexp_extract(context(all_, m, i), BEFORE, 1)).alias("pattern"),
            F.get(seeds, i).alias("seed"))))

    strings = let(find_all(F.col("text"), STRING), describe)
    return found.select("id", F.inline(strings)).filter("pattern <> ''")


def trusted_strings(found: DataFrame, rounds: int, least_trust: float, least_seeds: int) -> DataFrame:
    """(pattern, string) pairs, not known by form, that trusted patterns introduce."""
    edges = materialize(found.groupBy("pattern", "string").agg(F.max("seed").alias("seed"))
                        .withColumn("trust", F.col("seed").cast("double")))
    for _ in range(rounds):
        # One unknown string is added to each pattern, so that few examples earn little trust.
        patterns = edges.groupBy("pattern").agg(
            (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("pattern_trust"),
            F.count_if("seed").alias("seeds"))
        strings = edges.join(patterns, "pattern").groupBy("string").agg(
            F.avg("pattern_trust").alias("string_trust"))
        edges = materialize(edges.join(strings, "string").select(
            "pattern", "string", "seed",
            F.when(F.col("seed"), 1.0).otherwise(F.col("string_trust")).alias("trust")))
    good = edges.groupBy("pattern").agg(
        (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("pattern_trust"),
        F.count_if("seed").alias("seeds")).filter(
            (F.col("pattern_trust") >= least_trust) & (F.col("seeds") >= least_seeds))
    return edges.filter(~F.col("seed")).join(good, "pattern").select("pattern", "string")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       rounds: int = 3, least_trust: float = 0.6, least_seeds: int = 5) -> DataFrame:
    """Every row with ``personal``, an array of (kind, start, end) in code points, end exclusive.

    A pattern needs ``least_seeds`` distinct known identifiers and a trust of ``least_trust``
    before what else it introduces is reported, as kind ``context``.
    """
    found = materialize(strings_in_context(docs, id_column, text_column))
    trusted = trusted_strings(found, rounds, least_trust, least_seeds)
    by_context = (found.filter(~F.col("seed")).join(trusted, ["pattern", "string"]).groupBy("id")
                  .agg(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("more")))
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = pack(docs, own=F.col(id_column), known=known_forms(text))
    rows = rows.join(by_context, F.col("own").eqNullSafe(F.col("id")), "left")
    none = F.array().cast(f"array<{SPAN}>")
    return unpack(rows.withColumn("personal", F.concat(
        F.col("known").cast(f"array<{SPAN}>"), F.coalesce(F.col("more").cast(f"array<{SPAN}>"), none))),
        docs, "personal")
