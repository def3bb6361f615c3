"""Finding credentials in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, cloud access keys and long hex strings. For
everything else, long strings of letters, digits and the signs of common encodings go through a
battery of randomness tests under the encoding they appear to use:

* chi-squared: are all signs of the encoding's alphabet equally frequent?
* runs: do signs of the lower and upper half of the alphabet alternate as often as by chance?
* serial correlation: does a sign say anything about the next one?

Ordinary long words and paths fail these tests; keys and tokens pass. Short strings fail less
clearly than long ones, so the tests are judged per encoding and length class: in each class the
strings ruled out as "not random" are limited to a set share of wrong decisions
(Benjamini-Hochberg, on a fine histogram of p-values, so that nothing is sorted in one task).
What is not ruled out is reported.

Defined cases: a null text counts as empty and has no secrets; repeated rows are scanned
separately and weigh in the p-value counts as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack
from coverroute.llm.spans import SPAN, as_kind, find_all, let, overlaps

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]

#: Strings that may be random: at least this many signs, at least one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets of the encodings, in the order of their values.
HEX_SIGNS, BASE32_SIGNS = DIGITS + "ABCDEF", UPPER + "234567"
BASE64_SIGNS = UPPER + LOWER + DIGITS + "+/"

#: p-values are counted in bins of equal width on a logarithmic scale down to 10 ** -LOWEST.
BINS_PER_DECADE, LOWEST = 20, 12


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms."""
    assigned = F.filter(find_all(text, ASSIGNMENT, 2), lambda m: F.length(m["value"]) >= 6)
    return F.concat(as_kind("assign", assigned), as_kind("access", find_all(text, ACCESS_KEY)),
                    as_kind("hex", find_all(text, HEX)))


def normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal, to about 1e-7 (the polynomial of Zelen and Severo)."""
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

    def tail(x: Column) -> Column:
        series = let(1 / (1 + 0.2316419 * x), lambda t: sum(
            (w * F.pow(t, F.lit(i)) for i, w in enumerate(weights, 1)), F.lit(0.0)))
        return F.exp(-x * x / 2) / F.lit((2 * 3.141592653589793) ** 0.5) * series

    return let(z, lambda z: let(tail(F.abs(z)), lambda p: F.when(z >= 0, p).otherwise(1 - p)))


def randomness(string: Column, alphabet: Column) -> Column:
    """The p-value of "every sign is drawn evenly from the alphabet": three tests, combined by
    Bonferroni's rule. ``string`` holds signs of the alphabet only."""
    k, n = (F.length(c).cast("double") for c in (alphabet, string))

    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, sign: total + F.pow(
        n - F.length(F.replace(string, sign)), F.lit(2.0)))
    spread = 2 / (9 * (k - 1))
    uniform = normal_tail((F.pow(F.greatest(squares * k / n - n, F.lit(0.0)) / (k - 1), F.lit(1 / 3))
                           - (1 - spread)) / F.sqrt(spread))

    def alternate(upper: Column) -> Column:
        """Runs of signs from one half of the alphabet."""
        count = F.aggregate(upper, F.lit(0.0), lambda total, u: total + u)
        changes = F.aggregate(F.zip_with(upper, F.slice(upper, F.lit(2), F.size(upper)), lambda a, b: F.when(
            a != b, 1.0).otherwise(0.0)), F.lit(0.0), lambda total, x: total + x)
        return let(2 * count * (n - count), lambda both: 2 * normal_tail(
            F.abs(changes - both / n)
            / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))))

    def follow(values: Column) -> Column:
        """Serial correlation of neighbouring signs."""
        products = F.aggregate(F.zip_with(values, F.slice(values, F.lit(2), F.size(values)),
                                          lambda a, b: F.coalesce(a * b, F.lit(0.0))),
                               F.lit(0.0), lambda total, x: total + x)
        return 2 * normal_tail(F.abs(products) / ((k * k - 1) / 12 * F.sqrt(n - 1)))

    centred = F.transform(F.split(string, ""), lambda sign: F.instr(alphabet, sign) - (k + 1) / 2)
    return let(centred, lambda values: F.least(F.lit(1.0), 3 * F.least(
        uniform, alternate(F.transform(values, lambda v: (v > 0).cast("double"))), follow(values))))


def tested_strings(text: Column) -> Column:
    """Candidates with their class (encoding and length) and the bin of their p-value."""

    def test(m: Column) -> Column:
        text = m["match"]
        encoding = (F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
                    .when(text.rlike("^([a-z2-7]+|[A-Z2-7]+)$"), "base32").otherwise("base64"))
        alphabet = (F.when(encoding == "hex", HEX_SIGNS).when(encoding == "base32", BASE32_SIGNS)
                    .otherwise(BASE64_SIGNS))
        signs = F.when(encoding == "base64", F.translate(text, "-_", "+/")).otherwise(F.upper(text))
        p = let(alphabet, lambda a: let(signs, lambda s: randomness(s, a)))
        length = F.least(F.floor(F.log2(F.length(text).cast("double")) * 2), F.lit(20))
        level = F.ceil(F.log10(F.greatest(p, F.lit(10.0 ** -LOWEST))) * BINS_PER_DECADE)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        F.concat_ws("/", encoding, length).alias("family"), level.alias("level"))

    return F.transform(find_all(text, CANDIDATE), test)


def ruled_out_levels(docs: DataFrame, text_column: str, share_wrong: float) -> dict[str, int]:
    """Per class, the highest p-value level at which strings count as not random."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    strings = docs.select(F.explode(tested_strings(text)).alias("x"))
    levels = strings.groupBy("x.family", "x.level").agg(F.count(F.lit(1)).alias("n"))
    family = Window.partitionBy("family")
    expected = F.pow(F.lit(10.0), F.col("level") / BINS_PER_DECADE) * F.sum("n").over(family)
    found = F.sum("n").over(family.orderBy("level"))
    passed = levels.select("family", "level", (expected <= share_wrong * found).alias("ok"))
    return {r[0]: r[1] for r in
            passed.filter("ok").groupBy("family").agg(F.max("level")).collect()}


def scan_secrets(docs: DataFrame, text_column: str = "text", share_wrong: float = 0.01) -> DataFrame:
    """Every row with ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    ``random`` spans never overlap a span of a known form.
    """
    limits = ruled_out_levels(docs, text_column, share_wrong)
    text = F.coalesce(F.col(text_column), F.lit(""))
    limit = F.lit(None).cast("long")
    if limits:
        by_family = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])

    def stands_out(known: Column) -> Column:
        def check(tested: Column) -> Column:
            return let(overlaps(tested, known), lambda taken: F.filter(tested, lambda s, i: ~F.get(taken, i) & (
                level_of(s).isNull() | (s["level"] > level_of(s)))))
        return let(tested_strings(text), check)

    def level_of(s: Column) -> Column:
        return F.try_element_at(by_family, s["family"]) if limits else limit

    found = let(known_secrets(text), lambda known: F.concat(known, as_kind("random", stands_out(known))))
    return unpack(pack(docs, secrets=found.cast(f"array<{SPAN}>")), docs, "secrets")
