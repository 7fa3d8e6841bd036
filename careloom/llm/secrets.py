"""Secrets by format, and random strings by a battery of randomness tests.

Keys and passwords that no format gives away are still random: every symbol of their
alphabet is about as frequent, and neighbours tell nothing about each other. The symbols of
ordinary text are not, though a short string may look random by chance. Every long string
without spaces is tested in the alphabet that it seems to use:

* chi-squared: are the symbols equally frequent?
* runs: do symbols of the alphabet's upper and lower half alternate as chance would have it?
* serial correlation: are neighbours related?

A string that fails is no secret. Of the others, those count that ordinary text would hardly
produce: its symbols are less evenly spread, and its neighbours are those of the corpus's
short words. A corpus has many strings, so the limit for each range of lengths follows from
the false-discovery rate that is accepted there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.scratch import materialize
from careloom.llm.spans import apart_from, listed, with_spans

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
KINDS = ["assign", "access", "hex"]
_ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$"""

# Alphabets from the narrowest; a string uses the first that holds all its symbols.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    "^[0-9]*$": DIGITS,
    "^[0-9A-F]*$": DIGITS + "ABCDEF",
    "^[A-Z2-7]*$": UPPER + "234567",
    "^[0-9a-z]*$": DIGITS + LOWER,
    "^[0-9A-Za-z]*$": DIGITS + UPPER + LOWER,
    "^[0-9A-Za-z+/]*$": DIGITS + UPPER + LOWER + "+/",
    "": DIGITS + UPPER + LOWER + "_-+/",
}

# Chance that two letters of European text are equal, and that three are.
TEXT_PAIRS, TEXT_TRIPLES = 0.065, 0.0054

# Words of fewer symbols show which neighbours are ordinary; from here on they may be passwords.
WORD_BELOW = 12
# Share of neighbours in ordinary strings that may be any two symbols, as where words are joined.
JOINTS = 0.05
# A p-value is the better of two, one of them for any of seven alphabets and two ways to write a word.
CHOICES = 2 * 7 * 2

# Highest test value (in standard deviations) that a random string may show.
HIGHEST = 3.5
# Lengths from which a new range begins; p-values are kept in tenths of a power of ten.
RANGES = [20, 26, 32, 40, 64, 128]
TENTHS = 400


def ordinary_neighbours(texts: DataFrame) -> np.ndarray:
    """log10 of how likely each symbol follows another in the short words of column ``text``.

    Row 0 is for a string's first symbol; the others follow the order of the widest alphabet.
    """
    symbols = ALPHABETS[""]
    words = texts.select(F.explode(F.split("text", "[^A-Za-z0-9+/_-]+")).alias("word")).groupBy("word").count().where(
        F.length("word").between(1, WORD_BELOW - 1))
    pairs = words.select("count", F.explode(F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda at: F.when(
        at == 0, F.substring("word", 1, 1)).otherwise(F.col("word").substr(at, F.lit(2))))).alias("pair"))
    counts = np.zeros((len(symbols) + 1, len(symbols)))
    for pair, n in pairs.groupBy("pair").agg(F.sum("count")).collect():
        counts[symbols.index(pair[0]) + 1 if len(pair) == 2 else 0, symbols.index(pair[-1])] = n
    single = (counts.sum(axis=0) + 1) / (counts.sum() + len(symbols))
    counts[0] = counts.sum(axis=0)
    learned = (counts + len(symbols) * single) / (counts.sum(axis=1, keepdims=True) + len(symbols))
    return np.log10((1 - JOINTS) * learned + JOINTS / len(symbols))


def battery(value: Column, neighbourly: np.ndarray) -> Column:
    """The tests of one string, as a struct: ``odd``, the largest deviation from randomness
    in standard deviations, and ``p``, a bound on how likely ordinary text looks as random,
    as ``-10 log10``. `neighbourly` is from :func:`ordinary_neighbours`.
    """
    alphabet = F.lit(ALPHABETS[""])
    for pattern, symbols in reversed(ALPHABETS.items()):
        alphabet = F.when(value.rlike(pattern), F.lit(symbols)).otherwise(alphabet) if pattern else alphabet
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double"))

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda done, item: done + item)

    squares = total(F.transform(F.array_distinct(places), lambda c: F.pow(F.size(F.filter(places, lambda d: d == c)).cast("double"), F.lit(2))))
    free = k - 1
    uniform = (F.cbrt((k * squares / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

    neighbours = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                            lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle = (k + 1) / 2
    high = total(F.transform(places, lambda c: (c > middle).cast("double")))
    mixed = 2 * high * (n - high) / n
    changes = total(F.transform(neighbours, lambda pair: ((pair["a"] > middle) != (pair["b"] > middle)).cast("double")))
    runs = F.when(mixed > 1, (changes - mixed) / F.sqrt(mixed * (mixed - 1) / (n - 1))).otherwise(F.sqrt(n))
    products = total(F.transform(neighbours, lambda pair: (pair["a"] - middle) * (pair["b"] - middle)))
    serial = products / (F.sqrt(n - 1) * (k * k - 1) / 12)

    pairs = (squares - n) / (n * (n - 1))
    spread = F.sqrt(4 / n * (TEXT_TRIPLES - TEXT_PAIRS ** 2) + 2 * TEXT_PAIRS / (n * n))
    below = F.greatest((TEXT_PAIRS - pairs) / spread, F.lit(0.0))
    # Half of exp(-z^2 / 2) is never less than the normal distribution's tail.
    spread_tail = F.when(below > 0, (below * below / 2 + 0.693) / 2.302585).otherwise(0.0)

    # The chance that an ordinary string is t times as likely among random ones is at most 1 / t.
    # Words in capitals are as ordinary as others.
    written = F.when(value.rlike("[a-z]"), value).otherwise(F.lower(value))
    codes = F.transform(F.filter(F.split(written, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABETS[""]), c))
    table = F.lit(neighbourly.ravel())
    ordinary = total(F.zip_with(F.concat(F.array(F.lit(0)), F.slice(codes, F.lit(1), F.size(codes) - 1)), codes,
                                lambda a, b: F.element_at(table, a * len(ALPHABETS[""]) + b)))
    better = F.greatest(spread_tail, -ordinary - n * F.log10(k)) - float(np.log10(CHOICES))
    tail = F.greatest(F.least(F.floor(10 * better), F.lit(TENTHS)), F.lit(0)).cast("int")
    return F.struct(F.greatest(uniform, F.abs(runs), F.abs(serial)).alias("odd"), tail.alias("p"))


def accepted(counts: dict[int, int], rate: float) -> int:
    """The least p-value, in tenths, from which strings count as discoveries.

    `counts` has the strings per p-value. Benjamini and Hochberg's rule: of those accepted
    at most `rate` are expected to be false.
    """
    total, passed, least = sum(counts.values()), 0, TENTHS + 1
    for tenths in sorted(counts, reverse=True):
        passed += counts[tenths]
        if total * 10 ** (-tenths / 10) <= rate * passed:
            least = tenths
    return least


def find_secrets(docs: DataFrame, rate: float = 0.01, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns the id column and an array of spans (``start``, ``end``, ``value``, ``before``)
    for each kind: ``assign`` (a value of 12 or more symbols given to a password, secret,
    token or key), ``access`` (access key ids), ``hex`` (16 or more hexadecimal digits) and
    ``random``, other strings of 20 or more symbols found random, of which about `rate` may
    be ordinary. NULL and empty texts have none, repeated rows get equal results, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = with_spans(texts, PATTERNS).drop("text").withColumn("assign", F.filter("assign", lambda span: span["value"].rlike(_ASSIGNED)))
    neighbourly = ordinary_neighbours(texts)
    found = found.withColumn("random", apart_from("random", KINDS)).withColumn("random", F.transform("random", lambda span: span.withField(
        "tests", battery(span["value"], neighbourly))))
    seen = materialize(found, "secrets")

    def band(span: str) -> Column:
        length = F.expr(f"{span}.end - {span}.start")
        return sum(((length >= start).cast("int") for start in RANGES[1:]), F.lit(0))

    strings = seen.select(F.explode("random").alias("one")).where(F.col("one.tests.odd") <= HIGHEST)
    tallies: dict[int, dict[int, int]] = {k: {} for k in range(len(RANGES))}
    for k, tenths, n in strings.groupBy(band("one").alias("band"), "one.tests.p").count().collect():
        tallies[k][tenths] = n
    limits = F.array(*(F.lit(accepted(tallies[k], rate)) for k in range(len(RANGES))))

    def passes(span: Column) -> Column:
        length = span["end"] - span["start"]
        place = sum(((length >= start).cast("int") for start in RANGES[1:]), F.lit(1))
        return (span["tests"]["odd"] <= HIGHEST) & (span["tests"]["p"] >= F.element_at(limits, place))

    return seen.withColumn("random", F.transform(F.filter("random", passes), lambda span: span.dropFields("tests"))).withColumnRenamed("id", id_column)


def summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the spans with a format and the list of all spans."""
    return found.select(id_column, *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(KINDS, by_start=True), 256).alias("base_sha256"),
                        listed([*KINDS, "random"], by_start=True).alias("spans"))
