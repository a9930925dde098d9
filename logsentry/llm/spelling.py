"""Spelling variants grouped under their most frequent form, found in a trie of letter counts.

Two words are near if one letter was inserted, deleted or replaced.  Then their counts of each
group of letters differ by one surplus and one deficit at most.  So words are arranged in a trie
by their counts of one letter group after the other.  A depth-first search for a word's
neighbours carries a budget of one surplus and one deficit, and leaves every branch that
overspends it.  The words at the leaves it reaches are verified letter by letter.

The trie is cut into subtries of bounded size, which tasks search side by side.  Where to cut
follows from the numbers of words below each node.  A word is sent to each subtrie that the
search can reach, with what is left of its budget implied by its counts.  Words that no letter
group tells apart are dealt over several parts of a subtrie.

Null and too short words, and those that are too rare, are left out.  Words differ in case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import stored
from logsentry.session import ship_package

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent a form must be as its variant.
FACTOR = 10
#: Letter groups, one for each level of the trie; letters that are in none form the last one.
LEVELS = ("e", "n", "i", "a", "t", "r", "s", "o", "h", "u", "l", "d", "c", "gm", "bpv", "fkwy")
#: Words in a subtrie that are searched by one task.
SUBTRIE = 20_000
#: Pairs of a node's words and the words that reach it, below which they are compared at once.
LEAF_PAIRS = 100_000
#: Letters up to which words are compared in one table; longer ones are compared one by one.
TABLE_LETTERS = 64


# ---------------------------------------------------------------- letters

class Letters:
    """A batch of words as arrays: letter counts by group, and letters aligned to either end."""

    def __init__(self, words: list[str]):
        self.words = words
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.first = np.concatenate(([0], np.cumsum(self.length)))

    def counts(self) -> np.ndarray:
        group = np.full(1 << 21, len(LEVELS), np.uint8)
        for level, letters in enumerate(LEVELS):
            group[[ord(c) for c in letters]] = level
        cell = np.repeat(np.arange(len(self.words)) * (len(LEVELS) + 1), self.length) + group[self.codes]
        return np.bincount(cell, minlength=len(self.words) * (len(LEVELS) + 1)).reshape(len(self.words), -1).astype(np.int32)

    def aligned(self) -> tuple[np.ndarray, np.ndarray]:
        """Tables of the words' letters from the first on, and from the last back; zeros fill them up."""
        width = int(min(self.length.max(initial=0), TABLE_LETTERS)) + 1
        tables = np.zeros((2, len(self.words), width), np.uint32)
        for k in range(width - 1):
            has = np.flatnonzero(self.length > k)
            tables[0, has, k] = self.codes[self.first[has] + k]
            tables[1, has, k] = self.codes[self.first[has + 1] - 1 - k]
        return tables[0], tables[1]


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter leads from one word to the other."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def verified(words: Letters, tables: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a, b`` of different words are near."""
    ahead, behind = ((table[a] != table[b]).argmax(axis=1) for table in tables)
    shorter, longer = np.minimum(words.length[a], words.length[b]), np.maximum(words.length[a], words.length[b])
    # What the words share at either end leaves one letter of the longer one.
    found = (longer - shorter <= 1) & (ahead + behind >= longer - 1)
    for i in np.flatnonzero((longer > TABLE_LETTERS) & (longer - shorter <= 1)):
        found[i] = near(words.words[a[i]], words.words[b[i]])
    return found


# ---------------------------------------------------------------- the trie

def letter_counts(word: Column) -> Column:
    """The word's counts by letter group, as an array in the order of the trie's levels."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LEVELS]
    return F.array(*counts)


def subtries(words: DataFrame, most: int) -> dict[tuple[int, ...], int]:
    """The nodes where the trie is cut, with the number of parts of each.

    ``words`` has the letter counts in ``counts``.  Only nodes over the limit are looked into.
    """
    found, total = {}, words.count()
    # No more nodes than can be sent to every task, however many words there are.
    most = max(most, total // 50_000)
    if total <= most:
        return {(): 1}
    rest, above = words.select("counts"), None
    for level in range(1, len(LEVELS) + 1):
        node = F.slice("counts", 1, level)
        if above is not None:
            rest = rest.where(F.slice("counts", 1, level - 1).isin(*[F.array(*map(F.lit, n)) for n in above]))
        sizes = {tuple(r.node): r.n for r in rest.groupBy(node.alias("node")).agg(F.count(F.lit(1)).alias("n")).collect()}
        above = [n for n, size in sizes.items() if size > most and level < len(LEVELS)]
        found |= {n: -(-size // most) for n, size in sizes.items() if n not in set(above)}
        if not above:
            break
    return found


def _spend(more: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surplus and deficit after a level on which a word has ``more`` letters, and whether the budget allows it."""
    over, under = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
    return over, under, (over <= 1) & (under <= 1)


class Directory:
    """The trie above its subtries."""

    def __init__(self, nodes: dict[tuple[int, ...], int]):
        self.parts = list(nodes.values())
        self.children: dict = {}
        for number, node in enumerate(nodes):
            at = self.children
            for count in node[:-1]:
                at = at.setdefault(count, {})
            if node:
                at[node[-1]] = number
            else:
                self.children = number

    def reached(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``subtrie, rows, at home``: which words' searches reach a subtrie, and which of them belong to it."""
        every = np.arange(len(counts))
        pending = [(self.children, 0, every, np.zeros(len(counts), np.int32), np.zeros(len(counts), np.int32))]
        while pending:
            node, level, rows, surplus, deficit = pending.pop()
            if isinstance(node, int):
                yield node, rows, (surplus == 0) & (deficit == 0)
                continue
            for count, child in node.items():
                more = counts[rows, level] - count
                over, under, kept = _spend(more, surplus, deficit)
                # Of two words the later one in the trie looks for the earlier one.
                kept &= (more >= 0) | (surplus + deficit > 0)
                if kept.any():
                    pending.append((child, level + 1, rows[kept], over[kept], under[kept]))


def _sent(batches: Iterator[pd.DataFrame], nodes: dict[tuple[int, ...], int]) -> Iterator[pd.DataFrame]:
    directory = Directory(nodes)
    for batch in batches:
        counts = Letters(batch["word"].tolist()).counts()
        own = pd.util.hash_array(batch["word"].to_numpy(object), categorize=False)
        for subtrie, rows, home in directory.reached(counts):
            parts = directory.parts[subtrie]
            for part in range(parts):
                belongs = home & (own[rows] % parts == part)
                yield pd.DataFrame({"subtrie": subtrie, "part": part, "word": batch["word"].to_numpy()[rows],
                                    "n": batch["n"].to_numpy()[rows], "home": belongs})


def near_pairs(counts: np.ndarray, words: Letters, at_home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words, the first at home and earlier in the trie, by depth-first search from the root."""
    tables = words.aligned()
    by_text = np.argsort(np.array(words.words, object), kind="stable")
    order = by_text[np.lexsort(counts[by_text].T[::-1])]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    homes = order[at_home[order]]
    # Counts are cut at seven here, so that the sum of all differences fits a byte.
    levels = np.minimum(counts, 7).astype(np.int8).T.copy()
    none = np.zeros(len(counts), np.int8)
    pending = [(0, len(homes), 0, np.arange(len(counts)), none, none)]
    while pending:
        low, high, level, others, surplus, deficit = pending.pop()
        if (high - low) * len(others) <= LEAF_PAIRS or level == len(levels):
            step = max(1, LEAF_PAIRS // max(1, len(others)))
            for at in range(low, high, step):
                own = homes[at:min(high, at + step)]
                spent = np.broadcast_to(surplus + deficit, (len(own), len(others))).copy()
                for one in levels[level:]:
                    spent += np.abs(one[own][:, None] - one[others])
                a, b = np.nonzero(spent <= 2)
                a, b = own[a], others[b]
                kept = (rank[a] < rank[b]) & (np.abs(words.length[a] - words.length[b]) <= 1)
                a, b = a[kept], b[kept]
                good = verified(words, tables, a, b)
                yield a[good], b[good]
            continue
        column, own = levels[level][homes[low:high]], levels[level][others]
        edges = np.concatenate(([0], np.flatnonzero(np.diff(column)) + 1, [high - low])).tolist()
        for start, stop in zip(edges, edges[1:]):
            over, under, kept = _spend(own - column[start], surplus, deficit)
            pending.append((low + start, low + stop, level + 1, others[kept], over[kept], under[kept]))


def _searched(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of a pair found in a subtrie: the number of its near words there and the most frequent one."""
    words, n, text = Letters(group["word"].tolist()), group["n"].to_numpy(), group["word"].to_numpy(object)
    found = list(near_pairs(words.counts(), words, group["home"].to_numpy()))
    a, b = (np.concatenate([pair[i] for pair in found]) if found else np.zeros(0, int) for i in (0, 1))
    pairs = pd.DataFrame({"word": np.concatenate([a, b]), "other": np.concatenate([b, a])})
    # The most frequent words first, and of equally frequent ones the least.
    by_text = np.argsort(text, kind="stable")
    place = np.empty(len(n), np.int64)
    place[by_text[np.argsort(-n[by_text], kind="stable")]] = np.arange(len(n))
    pairs["place"] = place[pairs["other"]]
    best = pairs.groupby("word").agg(place=("place", "min"), n_near=("place", "size"))
    other = np.argsort(place)[best["place"]]
    return pd.DataFrame({"word": text[best.index], "n_near": best["n_near"].to_numpy(), "best": text[other], "best_n": n[other]})


# ---------------------------------------------------------------- groups

def near_words(words: DataFrame, most: int = SUBTRIE) -> DataFrame:
    """``word, n_near, best, best_n`` for each word of ``word, n`` that has near ones."""
    ship_package(words.sparkSession)
    nodes = subtries(words.select(letter_counts(F.col("word")).alias("counts")), most)
    sent = words.select("word", "n").mapInPandas(lambda batches: _sent(batches, nodes), "subtrie int, part int, word string, n long, home boolean")
    found = sent.groupBy("subtrie", "part").applyInPandas(_searched, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("rare"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", "top.best", (-F.col("top.rare")).alias("best_n"))


def _roots(words: DataFrame) -> DataFrame:
    """``word, root`` for the words of ``word, form`` that have a form."""
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each round doubles the steps taken; forms are ever more frequent, so they end.
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        after = stored(after, "forms")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        steps = after.select("word", "root")


def group_variants(occurrences: DataFrame, word: str, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   factor: int = FACTOR) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of enough letters and occurrences.

    ``form`` is the most frequent near word (the least of several) if it is ``factor`` times as
    frequent, and ``root`` the word at the end of such steps.
    """
    counted = occurrences.where(F.length(word) >= min_letters).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= min_count), "words")
    found = near_words(words)
    is_form = F.col("best_n") >= factor * F.col("n")
    known = stored(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "near-words")
    return known.join(_roots(known), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
