"""Operators over whole tables, against brute-force versions.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from logsentry.llm import contamination, exact_dedup, near_dedup, sharding, token_counts
from logsentry.llm.components import components
from logsentry.llm.jobs import BYTE_BPE, tokenizer_file
from logsentry.llm.work import likely_members, new_folder

SCHEMA = "doc_id long, text string, key string, n int, bucket long"


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "extra", 1, 2) for i, t in zip(ids, texts)], SCHEMA)


def prose(rng, n, size=3000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_exact_copies(spark):
    texts = ["a b", "ab", "a\tb ", None, "", " \n", "c", "c", " c", "A b"]
    got = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, texts), "doc_id", "text", bucket_entries=2).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    for own in groups.values():
        keep = min(own, key=lambda i: (-len(texts[i] or ""), i))
        for i in own:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(own), i == keep)
    repeated = table(spark, ["x y", "x y", None, "z", "z"], [1, 1, None, 5, None])
    kept = exact_dedup.drop_copies(repeated, "doc_id", "text")
    assert sorted(r.text or "" for r in kept.collect()) == ["", "x y", "z"] and kept.columns == repeated.columns
    assert exact_dedup.find_copies(table(spark, []), "doc_id", "text").count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 35), (50, 50)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {40: 30, 35: 30}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "One", "one two", "a  b c", "A b\nc"]
    for _ in range(12):
        base = prose(rng, rng.choice([8, 40, 150, 600])).split()
        for _ in range(rng.choice([1, 2, 6])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                words[rng.randrange(len(words))] = "edited" + str(rng.random())
            texts.append(" ".join(words))
    texts += texts[-3:]
    sets = [shingles(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts), "doc_id", "text", 3, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(root))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_dedup.drop_near_duplicates(table(spark, texts), "doc_id", "text", 3, 85)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in enumerate(root) if i == r}


def test_near_duplicates_that_share_only_long_lists(spark):
    # Each text leaves out a tenth of the same words: all are alike, few reach the threshold.
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(200)]
    sets = [set(rng.sample(pool, 180)) for _ in range(150)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert 20 < len(set(root)) < 130
    docs = table(spark, [" ".join(sorted(s)) for s in sets])
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, "doc_id", "text", 1, 85).collect()}
    assert got == dict(enumerate(root))


def test_members_are_found_without_a_shuffle(spark):
    rows = spark.range(0, 20000, 1, 7)
    keys = spark.range(0, 20000, 40).select(F.xxhash64("id").alias("key"))
    found = likely_members(rows, F.xxhash64("id"), keys)
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 20000, 40)) and len(ids) < 1500 and found.columns == ["id"]
    assert found.rdd.getNumPartitions() == 7
    assert likely_members(rows, F.xxhash64("id"), keys.limit(0)).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (5, 15, 40, 60)] + ["too short", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hidden = items[2].upper().replace(" ", ",\n")
    edited = items[3].split()
    edited[2] = "other"
    texts = [prose(rng, 200), prose(rng, 50) + " " + hidden + ". " + prose(rng, 50), " ".join(edited), items[3][:80], items[0], None, ""]
    docs = table(spark, texts)
    found = contamination.find_passages(docs, "doc_id", "text", bench, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 3), (4, 0)}
    assert [r.first_word for r in found if r.doc_id == 1] == [50]
    clean = contamination.drop_contaminated(docs, "doc_id", "text", bench, "item_id", "text")
    assert {r.doc_id for r in clean.collect()} == {0, 3, 5, 6} and clean.columns == docs.columns


def test_rows_with_null_or_repeated_ids_go_by_their_texts(spark):
    rng = random.Random(9)
    item, copied, unnamed, *clean = [prose(rng, 60) for _ in range(7)]
    texts = [copied, copied + " end", unnamed, unnamed + " end", unnamed + " end", *clean, item, None, None]
    docs = table(spark, texts, [1, None, None, None, None, None, None, 7, 7, 7, None, None])
    kept = near_dedup.drop_near_duplicates(docs, "doc_id", "text")
    left = [r.text for r in kept.collect()]
    assert len(left) == 9 and {copied, item, None, *clean} <= set(left) and copied + " end" not in left
    assert left.count(unnamed) + left.count(unnamed + " end") == 1 and kept.columns == docs.columns
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    free = contamination.drop_contaminated(docs, "doc_id", "text", bench, "item_id", "text")
    assert sorted(r.text or "" for r in free.collect()) == sorted(t or "" for t in texts if t != item)


def test_shards_fit_their_limit(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(1, 80)) for _ in range(400)] + [None, "", "é" * 50]
    docs = table(spark, texts, [None] * 100 + list(range(303)))
    planned = sharding.plan_shards(docs, "doc_id", "text", 8000).collect()
    sums = defaultdict(int)
    for r in planned:
        sums[r.shard] += r.n_bytes
    assert len(planned) == len(texts) and max(sums.values()) <= 8000
    assert {r.shard: r.shard_bytes for r in planned} == dict(sums)
    names = sorted(sums)
    assert not any(b.startswith(a) for a in names for b in names if a != b)
    folder = new_folder(spark, "shards")
    sharding.write_shards(docs, "doc_id", "text", 8000, folder)
    written = spark.read.parquet(folder)
    assert {r.shard: r["count"] for r in written.groupBy("shard").count().collect()}.keys() == sums.keys()


def test_token_rollup_deltas(spark):
    path = tokenizer_file(BYTE_BPE)
    count = lambda t: len(token_counts.load_ranks(path).encode_ordinary(t or ""))
    schema = "doc_id long, text string, source string, lang string"
    old = spark.createDataFrame([(1, "one two", "a", "en"), (2, "drei", "b", None), (3, None, "a", "en")], schema)
    new = spark.createDataFrame([(1, "one two three", "a", "en"), (3, None, "a", "en"), (4, "four", "a", "en")], schema)
    rollup = token_counts.TokenRollup(spark, path, "v1")
    rollup.commit("first", old)
    rollup.commit("first", old)
    rollup.commit("second", token_counts.revisions(old, new, "doc_id"))
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}
    assert got == {("a", "en"): (3, count("one two three") + count("four"))}


def test_long_text_pieces_keep_the_count():
    text = "word another, 12 third\n " * 3000
    encoding = token_counts.load_ranks(tokenizer_file(BYTE_BPE))
    parts = list(token_counts.pieces(text, 1000))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(len(encoding.encode_ordinary(p)) for p in parts) == len(encoding.encode_ordinary(text))
