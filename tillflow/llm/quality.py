"""Quality rules whose cutoffs are proven, on labelled documents, to spare good ones."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.session import run_folder

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

# What each rule measures, and the cutoffs it may take.  A document fails a
# rule when its value lies above the cutoff.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (0.05, 0.1, 0.2, 0.4, 0.8, 1.6)),
    "repeated_words": ("n_repeat_words / n_words", (0.1, 0.2, 0.3, 0.4)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "word_length": ("word_chars / n_words", (8.0, 10.0, 12.0, 16.0, 24.0)),
}
# Each rule's cutoffs by position, every rule's loosest first, then every rule's next.
TIGHTENINGS = [
    (rule, len(cutoffs) - step)
    for step in range(1, max(len(cutoffs) for _, cutoffs in RULES.values()) + 1)
    for rule, (_, cutoffs) in RULES.items()
    if step <= len(cutoffs)
]


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows, lines with a word."""
    text = text or ""
    # bytes.split() parts at exactly the six ASCII spaces; str.split() would part at more.
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    first: dict[tuple[bytes, bytes, bytes], int] = {}
    repeated = bytearray(n)
    for at, window in enumerate(zip(words, words[1:], words[2:])):
        seen = first.setdefault(window, at)
        if seen != at:
            repeated[seen : seen + 3] = repeated[at : at + 3] = b"\1\1\1"
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(repeated),
        len(lines),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES, dtype="int64")


def measure(documents: DataFrame, text: str = "text", stratum: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, the stratum (NULL: ``unknown``) and the measures of each text (NULL: no words)."""
    return documents.select(
        *keep, F.coalesce(F.col(stratum).cast("string"), F.lit("unknown")).alias("stratum"), measures(F.col(text)).alias("m")
    )


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """P(X <= k) for X binomial with n draws at ``rate``."""
    if k >= n:
        return 1.0
    log = math.lgamma(n + 1)
    terms = (
        log - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate)
        for i in range(k + 1)
    )
    return min(1.0, math.fsum(map(math.exp, terms)))


@dataclass(frozen=True)
class Cutoff:
    stratum: str
    rule: str
    cutoff: float


def _value(rule: str) -> Column:
    above, below = RULES[rule][0].split(" / ")
    return F.coalesce(F.try_divide(F.col(f"m.{above}"), F.col(f"m.{below}")), F.lit(0.0))


def _rejected(counts: Counter, positions: dict[str, int]) -> int:
    """Documents beyond any of the cutoffs at ``positions``; ``counts`` has them by the number of cutoffs exceeded per rule."""
    limits = [positions.get(rule, len(cutoffs)) for rule, (_, cutoffs) in RULES.items()]
    return sum(n for grades, n in counts.items() if any(grade > limit for grade, limit in zip(grades, limits)))


def choose_cutoffs(
    labelled: DataFrame, good: Column, max_false_rejection: float = 0.02, risk: float = 0.05, good_cost: int = 10
) -> list[Cutoff]:
    """Cutoffs that reject few good documents in every stratum.

    ``labelled`` comes from ``measure``; ``good`` tells its good documents.  All
    of them count, as numbers of documents per stratum, label and cutoffs
    exceeded.  In each stratum, sets of one cutoff per rule are tested from the
    loosest to the strictest, in the order of ``TIGHTENINGS``; a step that
    rejects no further bad document is passed over.  A set is proven when its
    good documents rejected, k of n, would be this few with a probability of at
    most ``risk`` / (number of strata tested) if it truly rejected more than
    ``max_false_rejection`` of them; the first that is not ends the tests.  So
    with probability 1 - ``risk`` no stratum loses more than that share of its
    good documents.  Within the last proven set, each rule takes the cutoff with
    the most bad documents rejected, less ``good_cost`` for each good one; of
    equals, the highest.

    A stratum with too few good labels to prove anything is not tested, takes
    no part of the risk, and gets no cutoff: with the defaults, one stratum
    needs 149 of them, and each of four needs 217.
    """
    exceeded = [
        sum(((_value(rule) > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)).alias(rule) for rule, (_, cutoffs) in RULES.items()
    ]
    labels: dict[bool, dict[str, Counter]] = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for stratum, is_good, *grades, n in labelled.groupBy("stratum", good.alias("good"), *exceeded).count().collect():
        labels[is_good][stratum][tuple(grades)] += n
    # Which strata are tested hangs on their numbers of labels alone, not on what the rules do to good documents.
    sizes = sorted(((fine.total(), stratum) for stratum, fine in labels[True].items() if stratum in labels[False]), reverse=True)
    tested = max((i for i, (n, _) in enumerate(sizes, 1) if chance_of_at_most(0, n, max_false_rejection) <= risk / i), default=0)
    chosen = []
    for n, stratum in sorted(sizes[:tested], key=lambda size: size[1]):
        fine, poor = labels[True][stratum], labels[False][stratum]
        proven = {rule: len(cutoffs) for rule, (_, cutoffs) in RULES.items()}
        for rule, at in TIGHTENINGS:
            stricter = proven | {rule: at}
            if _rejected(poor, stricter) == _rejected(poor, proven):
                continue
            if chance_of_at_most(_rejected(fine, stricter), n, max_false_rejection) > risk / tested:
                break
            proven = stricter
        for rule, (_, cutoffs) in RULES.items():
            gains = [(_rejected(poor, {rule: at}) - good_cost * _rejected(fine, {rule: at}), cutoffs[at]) for at in range(proven[rule], len(cutoffs))]
            gain, cutoff = max(gains, default=(0, 0.0))
            if gain > 0:
                chosen.append(Cutoff(stratum, rule, cutoff))
    return chosen


def passes(cutoffs: list[Cutoff]) -> Column:
    """Whether a measured document lies within all cutoffs of its stratum."""
    failed = F.lit(False)
    for c in cutoffs:
        failed = failed | ((F.col("stratum") == c.stratum) & (_value(c.rule) > c.cutoff))
    return ~failed


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated 3-word windows."""
    return (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))


def cutoffs_for(measured: DataFrame, labels: DataFrame, id: str = "doc_id") -> list[Cutoff]:
    """``choose_cutoffs`` over every measured document that ``labels`` (id, quality 0 or 1) covers; NULL is no label."""
    known = labels.where(F.col("quality").isNotNull()).groupBy(id).agg(F.min("quality").alias("quality"))
    return choose_cutoffs(measured.join(known, id).where(~base_failed()), F.col("quality") == 1)


def learn_cutoffs(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang") -> list[Cutoff]:
    """``cutoffs_for`` unmeasured documents."""
    return cutoffs_for(measure(documents, text, stratum, (id,)), labels, id)


def judge_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Measures and verdict of each document: id, measures, base_failed, kept.

    One row per input row, repeated and NULL ids included.  A NULL or empty
    text has no words and fails.  Texts are measured once; the measures, a few
    numbers each, are written to the shared folder for learning and judging.
    """
    folder = run_folder(documents.sparkSession, "quality")
    measure(documents, text, stratum, (id,)).write.parquet(folder)
    measured = documents.sparkSession.read.parquet(folder)
    kept = ~base_failed() & passes(cutoffs_for(measured, labels, id))
    return measured.select(id, "m.*", base_failed().alias("base_failed"), kept.alias("kept"))


def keep_good(documents: DataFrame, cutoffs: list[Cutoff], text: str = "text", stratum: str = "lang") -> DataFrame:
    """The rows of ``documents``, with all their columns, that pass the base rules and ``cutoffs``."""
    measured = measure(documents.select(F.struct("*").alias("row"), text, stratum), text, stratum, ("row",))
    return measured.where(~base_failed() & passes(cutoffs)).select("row.*")
