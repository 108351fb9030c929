"""Find secrets in text: known forms by pattern, unknown ones by their randomness."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder

# Known forms in the order in which spans with one start are listed: pattern,
# and what a match must hold to count.  An assignment's value has six
# characters or more.
VALUE = "[A-Za-z0-9+/_.=-]"
FORMS = {
    "assign": (
        rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{VALUE}+""",
        rf"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?{VALUE}{{6}}""",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encodings that a string may be in, tried in order.
ENCODINGS = (
    (r"^[0-9]+$", DIGITS),
    (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", LETTERS + "234567"),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", LETTERS + DIGITS),
    (r"", LETTERS.upper() + LETTERS + DIGITS + "+/"),
)
# Ordinary strings, that is words, names and numbers written together: the
# chance that two, or three, of their characters are equal, about that of
# European languages, and the share of neighbours of unlike kind (lower case,
# upper case, digit) where both cases occur, and elsewhere.  Neighbours across a
# hyphen or slash are in separate words.
TWO_EQUAL, THREE_EQUAL = 0.066, 0.0056
UNLIKE_IN_MIXED_CASE, UNLIKE_IN_ONE_CASE = 0.2, 0.1
UNLIKE = "(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"
# Strings with enough characters for the tests to tell them from words; under 20,
# only those that change their kind twice can have enough evidence.
SHORTEST = 12
CODE = "[A-Za-z0-9+/_-]"
CANDIDATE = rf"{CODE}{{20,}}|(?<!{CODE})(?=(?:{CODE}*?(?:{UNLIKE})){{2}}){CODE}{{{SHORTEST},}}"
LEAST_RANDOM = 0.001  # share of random strings that the randomness tests may miss
LENGTH_CLASSES = 8  # 12 to 23 characters, 24 to 47, ...; the last is open
BINS = 80  # of a p-value's exponent, down to 10**-20, four to each power of ten


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, found): code points, end exclusive."""
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def add(state: Column, pair: Column) -> Column:
        start = state.end + F.length(pair.before)
        end = start + F.length(pair.found)
        span = F.struct(start.alias("start"), end.alias("end"), pair.found.alias("found"))
        return F.struct(end.alias("end"), F.concat(state.spans, F.array(span)).alias("spans"))

    zero = F.struct(F.lit(0).alias("end"), empty.alias("spans"))
    # The text after the last match has no match beside it.
    all_spans = F.aggregate(F.filter(pairs, lambda p: p.found.isNotNull()), zero, add, lambda state: state.spans)
    return F.when(F.rlike(text, F.lit(pattern)), all_spans).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, at most a few per cent too high however small it is."""
    tail = math.sqrt(2 / math.pi) * F.exp(-z * z / 2) / (F.abs(z) + F.sqrt(z * z + 8 / math.pi))
    return F.when(z > 0, tail).otherwise(1 - tail)


def ordinariness(found: Column, n: Column, squares: Column) -> Column:
    """The p-value of an ordinary string looking so random, from its length and the squared counts of its characters.

    Random strings repeat fewer characters and change their kind more often.
    Fisher's rule joins both p-values; the second is Chernoff's bound.
    """
    mean = n * (n - 1) / 2 * TWO_EQUAL
    spread = n * (n - 1) / 2 * (TWO_EQUAL - TWO_EQUAL**2) + n * (n - 1) * (n - 2) * (THREE_EQUAL - TWO_EQUAL**2)
    varied = upper_tail((mean - (squares - n) / 2) / F.sqrt(spread))
    share = F.regexp_count(found, F.lit(UNLIKE)) / (n - 1)
    usual = F.when(F.rlike(found, F.lit("[a-z]")) & F.rlike(found, F.lit("[A-Z]")), UNLIKE_IN_MIXED_CASE).otherwise(UNLIKE_IN_ONE_CASE)
    like = 1 - share
    excess = share * F.log(share / usual) + F.when(like > 0, like * F.log(like / (1 - usual))).otherwise(0.0)
    surprise = F.when(share > usual, (n - 1) * excess).otherwise(0.0) - F.log(F.greatest(varied, F.lit(1e-300)))
    return F.exp(-surprise) * (1 + surprise)


def chance_of_text(found: Column, needed: float) -> Column:
    """The p-value of a string being ordinary: 1 for one that is not uniform random characters of its encoding.

    Three tests: chi-squared uniformity over the encoding's alphabet, runs of
    characters from its lower and upper half, and correlation of neighbours.
    The smallest of their three p-values is multiplied by three, so that all
    together err as often as one.  For strings that pass, ``ordinariness``
    says how likely words or numbers are to pass for random too.  Strings that
    could not get below ``needed`` even if all their characters differed get 1
    without a test.
    """
    encoded = F.lit(None).cast("struct<s:string,alphabet:string>")
    for pattern, alphabet in reversed(ENCODINGS):
        plain = F.lower(found) if len(alphabet) < 64 else F.translate(found, "-_", "+/")
        this = F.struct(plain.alias("s"), F.lit(alphabet).alias("alphabet"))
        encoded = F.when(F.rlike(found, F.lit(pattern)), this).otherwise(encoded)

    def counted(e: Column) -> Column:
        squares = F.aggregate(
            F.split(e.alphabet, ""),
            F.lit(0.0),
            lambda total, c: total + F.pow((F.length(e.s) - F.length(F.replace(e.s, c, F.lit("")))).cast("double"), F.lit(2)),
        )
        codes = F.transform(F.split(e.s, ""), lambda c: F.position(c, e.alphabet).cast("double"))
        return F.struct(
            F.length(e.s).cast("double").alias("n"), F.length(e.alphabet).cast("double").alias("k"), squares.alias("squares"), codes.alias("codes")
        )

    def centred(c: Column) -> Column:
        mean = F.aggregate(c.codes, F.lit(0.0), lambda total, x: total + x) / c.n
        high = F.transform(c.codes, lambda x: x > c.k / 2)
        return F.struct(c.n, c.k, c.squares, F.struct(mean.alias("mean"), high.alias("high"), c.codes.alias("codes")).alias("x"))

    def summed(c: Column) -> Column:
        n, x = c.n, c.x

        def add(total: Column, value: Column) -> Column:
            return total + value

        follow = F.slice(x.codes, F.lit(2), F.size(x.codes) - 1)
        products = F.zip_with(F.slice(x.codes, F.lit(1), F.size(x.codes) - 1), follow, lambda a, b: (a - x.mean) * (b - x.mean))
        changes = F.zip_with(
            F.slice(x.high, F.lit(1), F.size(x.high) - 1), F.slice(x.high, F.lit(2), F.size(x.high) - 1), lambda a, b: (a != b).cast("double")
        )
        return F.struct(
            n.alias("n"),
            c.squares.alias("squares"),
            (c.k - 1).alias("freedom"),
            (c.k / n * c.squares - n).alias("chi"),
            F.aggregate(changes, F.lit(1.0), add).alias("runs"),
            F.aggregate(F.transform(x.high, lambda h: h.cast("double")), F.lit(0.0), add).alias("highs"),
            F.aggregate(products, F.lit(0.0), add).alias("together"),
            F.aggregate(F.transform(x.codes, lambda v: (v - x.mean) * (v - x.mean)), F.lit(0.0), add).alias("spread"),
        )

    def tested(t: Column) -> Column:
        part = 2 / (9 * t.freedom)
        uneven = (F.pow(F.greatest(t.chi, F.lit(0.0)) / t.freedom, F.lit(1 / 3)) - (1 - part)) / F.sqrt(part)
        pairs = 2 * t.highs * (t.n - t.highs)
        expected = pairs / t.n + 1
        deviation = F.sqrt(F.greatest(pairs * (pairs - t.n), F.lit(0.0)) / (t.n * t.n * (t.n - 1)))
        runs = F.coalesce(F.try_divide(F.abs(t.runs - expected), deviation), F.sqrt(t.n))
        serial = F.coalesce(F.abs(F.try_divide(t.together, t.spread)) * F.sqrt(t.n), F.sqrt(t.n))
        random = 3 * F.least(upper_tail(uneven), 2 * upper_tail(runs), 2 * upper_tail(serial)) >= LEAST_RANDOM
        return F.when(random, ordinariness(found, t.n, t.squares)).otherwise(1.0)

    # Each step sees the one before as a lambda's argument, so it is computed once.
    steps = F.array(encoded)
    for step in (counted, centred, summed, tested):
        steps = F.transform(steps, step)
    n = F.length(found).cast("double")
    return F.when(ordinariness(found, n, n) <= needed, F.element_at(steps, 1)).otherwise(1.0)


def _bin(p: Column) -> Column:
    return F.least(F.lit(BINS), F.floor(-4 * F.log10(F.greatest(p, F.lit(1e-300))))).cast("int")


def _length_class(span: Column) -> Column:
    return F.least(F.lit(LENGTH_CLASSES - 1), F.floor(F.log2((span.end - span.start) / SHORTEST))).cast("int")


def reported_from(scanned: DataFrame, false_discovery: float) -> list[int]:
    """Per length class, the bin of p-values from which on strings are reported.

    Benjamini and Hochberg's rule holds the share of ordinary strings among the
    reported ones at ``false_discovery`` in each length class: it takes the
    largest p that is at most false_discovery times the share of strings at or
    below it.  Short strings are many and their evidence is weaker, so each
    class has a cutoff of its own.  Sums per class and bin give it without
    ordering the strings.
    """
    counts = scanned.select(F.explode("strings").alias("s")).groupBy(F.col("s.length_class"), _bin(F.col("s.p")).alias("bin")).count().collect()
    cutoffs = []
    for length_class in range(LENGTH_CLASSES):
        by_bin = {row["bin"]: row["count"] for row in counts if row["length_class"] == length_class}
        total, below, cutoff = sum(by_bin.values()), 0, BINS + 1
        for at in range(BINS, -1, -1):
            below += by_bin.get(at, 0)
            if total and 10 ** (-at / 4) <= false_discovery * below / total:
                cutoff = at
        cutoffs.append(cutoff)
    return cutoffs


def _known(text: Column, pattern: str, needed: str | None) -> Column:
    found = matches(text, pattern)
    return F.filter(found, lambda m: F.rlike(m.found, F.lit(needed))) if needed else found


def _as_spans(found: Column, form: int, kind: str) -> Column:
    return F.transform(
        found, lambda m: F.struct(m.start.alias("start"), F.lit(form).alias("form"), F.lit(kind).alias("kind"), m.end.alias("end"))
    )


def find_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text", false_discovery: float = 0.01) -> DataFrame:
    """Secrets in each text, as ``spans``: an array of (start, form, kind, end) in order of start.

    Positions are code points, ends exclusive; ``form`` orders kinds that share
    a start.  Kinds are those of FORMS and ``random``: strings apart from the
    former that are random by ``chance_of_text``, with at most the share
    ``false_discovery`` of ordinary ones expected among them.  One row per input
    row, repeated and NULL ids included; a NULL or empty text has no spans.
    """
    content = F.coalesce(text, F.lit(""))
    spans = [_as_spans(_known(content, *form), i, kind) for i, (kind, form) in enumerate(FORMS.items())]
    scanned = (
        documents.select(F.col(id), F.concat(*spans).alias("known"), matches(content, CANDIDATE).alias("strings"))
        .withColumn("strings", F.filter("strings", lambda m: ~F.exists("known", lambda k: (k.start < m.end) & (m.start < k.end))))
        .withColumn("strings", F.transform("strings", lambda m: F.struct(m.start.alias("start"), m.end.alias("end"), _length_class(m).alias("length_class"), chance_of_text(m.found, false_discovery).alias("p"))))
    )
    folder = run_folder(documents.sparkSession, "secret-scan")
    scanned.write.parquet(folder)
    scanned = documents.sparkSession.read.parquet(folder)

    cutoffs = F.array(*[F.lit(c) for c in reported_from(scanned, false_discovery)])
    unknown = F.filter("strings", lambda m: _bin(m.p) >= F.element_at(cutoffs, m.length_class + 1))
    unknown = _as_spans(unknown, len(FORMS), "random")
    return scanned.select(id, F.array_sort(F.concat("known", unknown)).alias("spans"))
