"""Personal data by format, and other identifying numbers by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers have formats
that prove themselves. Local phone numbers, account and identity numbers do not: they look
like any other number. Several simple labelers vote on them, by their format, by word lists
and by what stands around them. Nobody has to label text: expectation-maximisation finds
how reliable each labeler is from how they agree over the whole corpus. Its verdicts train
a classifier on the number's shape and context, which also decides where no labeler votes.

Votes and features take few values, so both fits need only the number of candidates per
combination, whatever the corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.scratch import materialize
from careloom.llm.spans import apart_from, listed, with_spans

# Equal to the plain formats, but written so that a search never tries a run twice: a match
# starts where a run starts or the last match ended, and runs are taken as a whole.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9+.,-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9@])",
}
KINDS = ["email", "ip", "card", "phone"]

PERSONAL_CUES = ("phone|tel|mobile|cell|fax|call|contact|account|iban|ssn|social security|passport|licen[cs]e no|id no|customer|patient|"
                 "member|telefon|handy|konto|ausweis|kunde|téléphone|portable|compte|passeport|teléfono|móvil|cuenta|pasaporte|dni")
OTHER_CUES = "isbn|issn|doi|version|page|seite|chapter|figure|table|price|total|sum|order|http|www|[$€£=]|population|year|jahr|année|año"

# Labelers: a condition for yes, one for no; neither is an abstention. `value` is the number,
# `before` the text in front of it.
LABELERS = {
    "format": (r"value rlike '^[(]?0[0-9]{1,4}[)]?[ /-][0-9][0-9 -]{4,}$|^[(]?[0-9]{3}[)]?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$'",
               r"value rlike '^(19|20)[0-9]{2}[ ./-]|[./-](19|20)[0-9]{2}$|^[0-9]{1,3}([ .][0-9]{3})+$'"),
    "word_list": (f"before rlike '(?i)({PERSONAL_CUES})[^0-9]{{0,15}}$'", f"before rlike '(?i)({OTHER_CUES})[^0-9]{{0,15}}$'"),
    "context": (r"before rlike '[:#] ?$|@'", r"before rlike '^[^\\p{L}]{0,20}$'"),
}
# Features of the classifier, each with the values 0, 1, ...
FEATURES = {
    "digits": ("least(greatest(length(regexp_replace(value, '[^0-9]', '')) - 7, 0) div 3, 4)", 5),
    "groups": ("least(size(split(value, '[^0-9]+')) - 1, 4)", 5),
    "leading_zero": ("int(value rlike '^[(]?0')", 2),
    "colon": ("int(before rlike '[:#] ?$')", 2),
    "after_word": (r"int(before rlike '\\p{L}[^\\p{L}0-9]{0,3}$')", 2),
}


def _luhn(digits: Column) -> Column:
    places = F.transform(F.split(F.reverse(digits), ""), lambda digit, k: F.when(k % 2 == 0, digit.cast("int")).otherwise(
        digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _valid(kind: str) -> Column:
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return F.filter(kind, {
        "ip": lambda span: span["value"].rlike(rf"^{part}(\.{part}){{3}}$"),
        "card": lambda span: F.when(F.length(digits(span)).between(13, 19), _luhn(digits(span))).otherwise(False),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind])


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of yes for each combination of votes (1 yes, -1 no, 0 none).

    Expectation-maximisation: labelers err independently of each other, each at its own
    rates, which start as better than chance.
    """
    yes = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        share = (yes @ counts + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for vote in (-1, 0, 1):
            cast = votes == vote
            given = [(cast.T @ (belief * counts) + (1 + 2 * (vote * side > 0))) / (belief @ counts + 5)
                     for side, belief in ((1, yes), (-1, 1 - yes))]
            odds += cast @ np.log(given[0] / given[1])
        yes = 1 / (1 + np.exp(-odds))
    return yes


def fit_classifier(features: np.ndarray, yes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on 0/1 `features` with a small penalty, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (yes - guess)) - weights
        curve = (features.T * (counts * guess * (1 - guess))) @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns the id column and an array of spans (``start``, ``end``, ``value``, ``before``)
    for each kind: ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits with a
    right check digit), ``phone`` (international, 9 to 15 digits) and ``number``, other
    numbers that the classifier takes for personal. NULL and empty texts have none, repeated
    rows get equal results, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = with_spans(texts, PATTERNS).drop("text").withColumns({kind: _valid(kind) for kind in ("ip", "card", "phone")})
    found = found.withColumn("number", apart_from("number", KINDS))
    seen = materialize(found, "personal-data")

    # Numbers of a proven kind take part, so that the labelers meet some certain cases.
    numbers = seen.select(F.explode(F.concat("number", "phone", "card")).alias("one")).select("one.*")
    names = [*LABELERS, *FEATURES]
    table = numbers.select(
        *(F.when(F.expr(yes), 1).when(F.expr(no), -1).otherwise(0).alias(name) for name, (yes, no) in LABELERS.items()),
        *(F.expr(value).cast("int").alias(name) for name, (value, _) in FEATURES.items())).groupBy(names).count().collect()
    rows = np.array([tuple(row) for row in table], dtype=np.int64).reshape(-1, len(names) + 1)
    votes, values, counts = rows[:, :len(LABELERS)], rows[:, len(LABELERS):-1], rows[:, -1]
    combined, place = np.unique(votes, axis=0, return_inverse=True)
    place = place.ravel()
    yes = fit_votes(combined, np.bincount(place, weights=counts, minlength=len(combined)))[place] if len(rows) else np.zeros(0)
    hot = np.concatenate([np.ones((len(rows), 1)), *(values[:, [k]] == np.arange(size) for k, (_, size) in enumerate(FEATURES.values()))], axis=1)
    weights = fit_classifier(hot, yes, counts)

    score, at = f"{weights[0]:.6f}D", 1
    for value, size in FEATURES.values():
        score += f" + element_at(array({', '.join(f'{w:.6f}D' for w in weights[at:at + size])}), int({value}) + 1)"
        at += size
    score = score.replace("value,", "one.value,").replace("value rlike", "one.value rlike").replace("before rlike", "one.before rlike")
    return seen.withColumn("number", F.expr(f"filter(number, one -> {score} > 0)")).withColumnRenamed("id", id_column)


def summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the proven spans and the list of all spans."""
    return found.select(id_column, *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed([*KINDS, "number"]).alias("spans"))
