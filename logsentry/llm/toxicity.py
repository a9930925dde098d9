"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters and digits that stand for letters
turned into those letters, anything else between words into spaces.  The lexicon holds word
beginnings with weights, so an insult is found with any ending; exceptions are common words that
begin alike but are harmless, and phrases of two or three words that make a match harmless.  The weights found are summed,
divided by the text's length in words, and mapped to a probability.

``fit_lexicon`` learns the entries, exceptions and the mapping from labelled texts.  Without texts
of both labels nothing can be learnt, and every text counts as harmless.  Null and
empty texts have no words and get the score of a text without matches.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import text_of
from logsentry.session import ship_package

#: Labelled texts of each class that a lexicon is learnt from, at most; the rest are not needed.
SAMPLE_PER_CLASS = 3000
#: Lengths of word beginnings that may become entries.
BEGINNINGS = range(3, 11)
#: Evidence an entry needs (log-likelihood ratio; 24 is about one in a million by chance), and its lift.
EVIDENCE, LIFT = 24.0, 8.0

_FOLD = str.maketrans(
    {c: " " for c in map(chr, range(0x3040)) if unicodedata.category(c)[0] in "PSZC" and c != " "}
    | dict(zip("0134578", "oieastb"))
    | dict(zip("аеорсухіјѕԁοαν", "aeopcyxijsdoav"))
    | {"​": None, "­": None})


def fold(text: str) -> str:
    """The text as words in plain letters, with a space before and after each."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Weighted word beginnings, harmless phrases, and the line that maps density to log odds."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = -1.0

    def matcher(self):
        """The automaton over all entries and exceptions, or None if there are none."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton

    def density(self, text: str, automaton) -> float:
        """Weight of the matches outside exceptions, for each hundred words, on a log scale."""
        if automaton is None:
            return 0.0
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
        total, safe = 0.0, 0
        # An exception covers all matches that begin inside it; its last space belongs to the next word.
        for start, end, weight in sorted(found, key=lambda x: (x[0], x[2] is not None)):
            if weight is None:
                safe = max(safe, end)
            elif start >= safe:
                total += weight
        if not total:
            return 0.0
        return math.log1p(100 * total / len(folded.split()))

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * density + self.offset)))


def _evidence(a: int, b: int, n1: int, n0: int) -> float:
    """Log-likelihood ratio of an entry in ``a`` of ``n1`` toxic and ``b`` of ``n0`` clean texts."""
    share, total = (a + b) / (n1 + n0), 0.0
    for k, n in ((a, n1), (b, n0)):
        for count, expected in ((k, n * share), (n - k, n * (1 - share))):
            total += count * math.log(count / expected) if count else 0.0
    return 2 * total


def fit_lexicon(texts: list[str], labels: list[int]) -> Lexicon:
    """Learn entries, exceptions and the score's mapping from texts labelled 1 (toxic) or 0."""
    words = [set(fold(t).split()) for t in texts]
    n = Counter(labels)
    if not n[0] or not n[1]:
        return Lexicon({})
    seen = {0: Counter(), 1: Counter()}
    for own, label in zip(words, labels):
        seen[label].update(own)
    # Words about as common in clean texts tell nothing, whatever they begin with.
    common = {w for w, k in seen[0].items() if k >= 3 and seen[1][w] / n[1] < 3 * k / n[0]}
    starts = {0: Counter(), 1: Counter()}
    for label in (1, 0):
        for own, is_label in zip(words, labels):
            if is_label == label:
                begun = {w[:k] for w in own - common for k in BEGINNINGS if k <= len(w)}
                starts[label].update(begun if label else begun & starts[1].keys())
    lifts = {g: (a / n[1]) / ((starts[0][g] + 0.5) / n[0]) for g, a in starts[1].items()}
    weights: dict[str, float] = {}
    for entry in sorted(lifts, key=lambda g: (len(g), g)):
        if lifts[entry] < LIFT or _evidence(starts[1][entry], starts[0][entry], n[1], n[0]) < EVIDENCE:
            continue
        if all(lifts[entry] > 2 * lifts[entry[:k]] for k in BEGINNINGS if entry[:k] in weights and k < len(entry)):
            weights[entry] = math.log(lifts[entry])
    exceptions = {w for w in common if any(w[:k] in weights for k in BEGINNINGS)}
    phrases = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels):
        phrases[label].update(_phrases(fold(text).split(), weights, exceptions))
    exceptions |= {p for p, k in phrases[0].items() if k >= 3 and phrases[1][p] / n[1] < 3 * k / n[0]}
    lexicon = Lexicon(weights, sorted(exceptions))
    automaton = lexicon.matcher()
    lexicon.slope, lexicon.offset = _logistic(np.array([lexicon.density(t, automaton) for t in texts]), np.array(labels, float))
    return lexicon


def _phrases(words: list[str], weights: dict[str, float], exceptions: set[str]) -> set[str]:
    """The phrases of two and three words around the words that the lexicon finds."""
    around = set()
    for i, word in enumerate(words):
        if word not in exceptions and any(word[:k] in weights for k in BEGINNINGS):
            for size in (2, 3):
                around |= {" ".join(words[at:at + size]) for at in range(max(0, i - size + 1), i + 1) if at + size <= len(words)}
    return around


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (y - p) - ridge * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def held_out(id_column: str) -> Column:
    """Whether a row is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, id_column: str, text: str, labels: DataFrame, label: str,
          per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Fit a lexicon on at most ``per_class`` labelled texts of each class, none of them held out."""
    known = labels.where(~held_out(id_column) & F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
    known = known.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
    order = (F.xxhash64("_id"), F.col("_id"))
    picked = [known.where(F.col("_label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # 2 * per_class rows at most
    rows = docs.join(chosen, docs[id_column] == chosen["_id"]).select("_id", text_of(text).alias("_text"), "_label")
    sample = sorted(map(tuple, rows.collect()))
    return fit_lexicon([r[1] for r in sample], [r[2] for r in sample])


def score_texts(docs: DataFrame, text: str, lexicon: Lexicon, into: str = "toxicity") -> DataFrame:
    """Add ``into``, the probability that a text is toxic."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.matcher()
        for texts in batches:
            yield texts.map(lambda t: lexicon.score(lexicon.density(t, automaton))).astype("float64")

    ship_package(docs.sparkSession)
    return docs.withColumn(into, scored(text_of(text)))
