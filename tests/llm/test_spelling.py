"""Spelling variants against a comparison of all pairs, on words that the tests make."""

import random

from logsentry.llm import spelling


def expected(counts, factor=10):
    out = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if spelling.near(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= factor * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    for word in counts:
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = (out[word][0], root, *out[word][1:])
    return out


def made_up_words(number, letters, seed):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(7, 9))): rng.choice([2, 3, 5, 40, 70, 900]) for _ in range(number)}


def check(spark, counts, **settings):
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr("explode(array_repeat(word, n)) word")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(rows, "word", **settings).collect()}
    assert found == expected(counts)


def test_equals_all_pairs(spark):
    check(spark, made_up_words(700, "eaé", 1))


def test_subtries_and_parts_lose_no_pair(spark, monkeypatch):
    # Letters of one group only, so that words must be dealt over parts.
    monkeypatch.setattr(spelling, "SUBTRIE", 20)
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 50)
    counts = made_up_words(300, "en", 2) | made_up_words(300, "xzq", 3)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.n_near, r.best) for r in spelling.near_words(words, 20).collect()}
    for word in counts:
        near = sorted((w for w in counts if spelling.near(word, w)), key=lambda w: (-counts[w], w))
        assert found.get(word, (0, None)) == (len(near), near[0] if near else None)


def test_chains_long_words_and_ties(spark):
    long = "abcdefgh" * 20
    check(spark, {"harbours": 2000, "harbour": 150, "harbor": 9, "harbourt": 12, "habourt": 1 + 1, long: 3, long[1:]: 40,
                  long + "xy": 2, "aaaaaaaa": 20, "aaaaaaab": 20, "aaaaaaac": 2} | {}, min_letters=6)


def test_rare_short_and_missing_words(spark):
    rows = spark.createDataFrame([("letters",), ("letters",), ("lettters",), ("six",), ("six",), (None,), ("",)], "word string")
    assert [tuple(r) for r in spelling.group_variants(rows, "word").collect()] == [("letters", None, "letters", 2, 0, None)]
    assert spelling.group_variants(rows.where("false"), "word").count() == 0


def test_near():
    assert spelling.near("abc", "abd") and spelling.near("abc", "ac") and spelling.near("bc", "abc")
    assert not spelling.near("abc", "abc") and not spelling.near("abc", "acb") and not spelling.near("abc", "a")
