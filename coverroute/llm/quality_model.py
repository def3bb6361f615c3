"""A text quality classifier that needs no labelled data.

Several simple heuristics each vote on a document: accept, reject or abstain. How far each can be
trusted is estimated from how they agree, by expectation-maximisation over the counts of all vote
patterns in the corpus. The resulting probabilities are the labels of a linear model on hashed
text features, which also judges documents on which the heuristics are silent.

Votes are counted over all documents. The linear model is fitted on the driver to a sample of at
most ``sample_size`` documents that the votes call good and as many that they call bad, weighted
back to their true shares; it is then applied to every document.

Defined cases: a text without words (null, empty or blank) has quality 0; repeated rows count as
often as they occur; if no document looks bad, all with words are accepted; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack
from coverroute.llm.shingles import mix, word_slices
from coverroute.session import materialize

REJECT, ACCEPT, ABSTAIN = 0, 1, 2

#: Hashed features of a text.
FEATURES = 1024

#: Words over which the variety of a text is measured at a time, as it falls with length.
WINDOW = 200

#: For each heuristic: votes "accept" in the first range of its signal, "reject" in the second.
RULES = {
    "symbols": ((0.0, 0.05), (0.3, np.inf)),  # signs of markup and tables per word
    "plain": ((0.97, 1.0), (0.0, 0.92)),  # letters, digits and full stops among the signs
    "exclamations": ((0.0, 0.1), (0.4, np.inf)),  # per word
    "capitals": ((0.0, 0.2), (0.6, 1.0)),  # share of ASCII letters
    "echoes": ((0.0, 0.05), (0.2, 1.0)),  # share of words equal to the one before
    "variety": ((0.3, 1.0), (0.0, 0.15)),  # distinct words per word, mean of all windows
    "sentences": ((0.03, 0.4), (0.0, 0.01)),  # full stops and commas per word
}


def _byte_class() -> np.ndarray:
    """Letters by case, digits, white space and bytes beyond ASCII as one class each; every other
    sign is its own."""
    kind = np.arange(256, dtype=np.uint64)
    for signs, code in ((range(97, 123), 1), (range(65, 91), 2), (range(48, 58), 3),
                        ((9, 11, 12, 13, 32), 4), (range(128, 256), 1)):
        kind[list(signs)] = code
    return kind


_CLASS = _byte_class()
#: Signs of ordinary prose: letters, digits and its most common punctuation.
_PLAIN = np.isin(_CLASS, [1, 2, 3]) | np.isin(np.arange(256), list(b".,;:?'()-"))


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags)][ends]
    return np.diff(np.r_[0, sums]).astype(float)


def _variety(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and minimum per text of the distinct words per word in consecutive windows. The last
    window of a longer text reaches back to be a full one."""
    begins = np.r_[0, counts[:-1]]
    n = counts - begins
    windows = np.maximum(-(-n // WINDOW), 1)
    first = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(n)), windows)
    start = begins[text] + np.minimum((np.arange(len(text)) - first[text]) * WINDOW,
                                      np.maximum(n[text] - WINDOW, 0))
    size = np.minimum(n[text], WINDOW)
    window = np.repeat(np.arange(len(text)), size)
    at = np.arange(len(window)) + (start - np.cumsum(size) + size)[window]
    # Sorted by window in the high bits and word hash in the low ones, equal words are neighbours.
    bits = np.uint64(len(text).bit_length())
    keys = np.sort((window.astype(np.uint64) << (np.uint64(64) - bits)) | (words[at] >> bits))
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    distinct = np.bincount(window[new], minlength=len(text))
    share = distinct / np.maximum(size, 1)
    return np.add.reduceat(share, first) / windows, np.minimum.reduceat(share, first)


def _signals(data, ends, words, counts) -> dict[str, np.ndarray]:
    """The signal of each heuristic, and the number of words, for a slice of texts."""
    n = np.diff(np.r_[0, counts]).astype(float)
    per_word = np.maximum(n, 1)
    upper = _per_text((data >= 65) & (data <= 90), ends)
    lower = _per_text((data >= 97) & (data <= 122), ends)
    echo = np.r_[False, words[1:] == words[:-1]][:len(words)]
    begins = np.r_[0, counts[:-1]]
    echo[begins[begins < len(words)]] = False
    variety, least_variety = _variety(words, counts)
    return {
        "words": n,
        "symbols": _per_text(np.isin(data, np.frombuffer(b"#*$%&|<>{}~^", np.uint8)), ends) / per_word,
        "plain": _per_text(_PLAIN[data], ends) / np.maximum(_per_text(_CLASS[data] != 4, ends), 1),
        "exclamations": _per_text(data == ord("!"), ends) / per_word,
        "capitals": upper / np.maximum(upper + lower, 1),
        "echoes": _per_text(echo, counts) / per_word,
        "variety": variety,
        "least_variety": least_variety,
        "sentences": _per_text((data == ord(".")) | (data == ord(",")), ends) / per_word,
    }


def vote_patterns(texts: pa.Array) -> np.ndarray:
    """The votes of all heuristics as one number in base 3, -1 for a text without words."""
    out = [np.empty(0, np.int64)]
    for part in word_slices(texts):
        signals = _signals(*part)
        pattern = np.zeros(len(part[1]), np.int64)
        for name, ranges in RULES.items():
            accept, reject = ((signals[name] >= low) & (signals[name] <= high) for low, high in ranges)
            pattern = pattern * 3 + np.where(accept, ACCEPT, np.where(reject, REJECT, ABSTAIN))
        out.append(np.where(signals["words"] > 0, pattern, -1))
    return np.concatenate(out)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of hashed features per slice: frequencies of three neighbouring byte classes, and the
    level of each word signal. Texts without words have no features at all."""
    for part in word_slices(texts):
        data, ends, _, _ = part
        kind = _CLASS[data]
        triples = (kind[:-2] << np.uint64(16)) + (kind[1:-1] << np.uint64(8)) + kind[2:]
        slot = (mix(triples) % np.uint64(FEATURES)).astype(np.int64)
        text = np.searchsorted(ends, np.arange(len(slot)), "right")
        x = np.bincount(text * FEATURES + slot, minlength=len(ends) * FEATURES).reshape(-1, FEATURES)
        x = np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1))
        signals = _signals(*part)
        for i, name in enumerate(("echoes", "variety", "words", "least_variety")):
            level = np.floor(10 * signals[name] if name != "words" else np.log2(signals[name] + 1))
            slot = mix((level + 100 * (i + 1) + (1 << 30)).astype(np.uint64)) % np.uint64(FEATURES)
            x[np.arange(len(x)), slot.astype(np.int64)] += 1
        x[signals["words"] == 0] = 0
        yield x


def estimate_labels(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """For each vote pattern the probability that its documents are good, from the patterns'
    counts. The heuristics are taken to err independently of each other."""
    keys = sorted(k for k in patterns if k >= 0)
    count = np.array([patterns[k] for k in keys], float)
    votes = np.array([[k // 3 ** i % 3 for i in range(len(RULES))] for k in keys]).reshape(-1, len(RULES))
    cast = np.stack([votes == v for v in (REJECT, ACCEPT, ABSTAIN)], axis=2).astype(float)
    # start from the majority: one rejection outweighs the acceptances that any text collects
    good = np.where((votes == REJECT).any(axis=1), 0.2, 0.95)
    for _ in range(rounds):
        score = []
        for belief in (good, 1 - good):
            weight = count * belief
            share = (np.einsum("k,kjv->jv", weight, cast) + 0.1) / (weight.sum() + 0.3)
            score.append(np.log((weight.sum() + 1) / (count.sum() + 2))
                         + np.einsum("kjv,jv->k", cast, np.log(share)))
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50)))
    return dict(zip(keys, good.tolist())) | {-1: 0.0}


def fit_linear(x: np.ndarray, good: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (good - p)) - penalty * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def linear_score(text: Column, beta: np.ndarray) -> Column:
    """The model's probability that a text is good; 0 without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for x in text_features(texts):
            p = 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))
            out.append(np.where(x.any(axis=1), p, 0.0))
        return pa.array(np.concatenate(out))

    return score(text)


def learn_quality(docs: DataFrame, text_column: str = "text", sample_size: int = 4000) -> np.ndarray:
    """Weights of the linear model, learned from the documents alone."""

    @F.arrow_udf("long")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array(vote_patterns(texts))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float32).tobytes() for x in text_features(texts) for row in x],
                        pa.binary())

    text = F.col(text_column)
    voted = materialize(docs.select(F.xxhash64(text).alias("content"), votes(text).alias("votes")))
    patterns = {r[0]: r[1] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** len(RULES)
    good = estimate_labels(patterns)
    with_words = sum(n for k, n in patterns.items() if k >= 0)
    x, labels, weights = [], [], []
    for side in (True, False):
        chosen = [k for k, p in good.items() if k in patterns and k >= 0 and (p >= 0.5) == side]
        total = sum(patterns[k] for k in chosen)
        if not total:
            return np.r_[np.zeros(FEATURES), 30.0 if not side else -30.0]
        sample = (voted.filter(F.col("votes").isin(chosen)).groupBy("content")
                  .agg(F.first("votes").alias("votes"), F.count(F.lit(1)).alias("copies"))
                  .orderBy("content").limit(sample_size))
        rows = (docs.select(text.alias("text"), F.xxhash64(text).alias("content"))
                .join(F.broadcast(sample), "content").dropDuplicates(["content"])
                .select(features("text").alias("x"), "votes", "copies").collect())
        copies = np.array([r.copies for r in rows], float)
        x += [np.frombuffer(r.x, np.float32) for r in rows]
        labels += [good[r.votes] for r in rows]
        # The weights add up to the same at any table size, so the ridge acts alike on all of them.
        weights += (copies / copies.sum() * total / with_words * 2 * sample_size).tolist()
    return fit_linear(np.array(x), np.array(labels), np.array(weights))


def classify_quality(docs: DataFrame, text_column: str = "text", threshold: float = 0.5,
                     sample_size: int = 4000) -> DataFrame:
    """Every row with ``quality`` (0 to 1) and ``accepted``."""
    beta = learn_quality(docs, text_column, sample_size)
    scored = pack(docs, quality=linear_score(F.col(text_column), beta))
    return unpack(scored.withColumn("accepted", F.col("quality") >= threshold), docs, "quality", "accepted")
