"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

A window has as many words as a benchmark item.  Its fingerprint sums, bit by bit, the
weighted hashes of its five-word shingles.  Fingerprints are cut into sixteen blocks and
joined on equal blocks: two fingerprints that differ in at most fifteen bits agree in one
block at least, so no pair within that radius is missed.  The pairs left are verified by
their exact weighted shingle similarity.  A shingle weighs as much as its letters, so long
words count for more than short ones.

A window that shares no shingle with any item has similarity zero to all of them; only
windows placed where a shared shingle puts them are fingerprinted.

Words are runs of letters and digits in lower case, so case, punctuation and line breaks do
not hide a passage.  Null and empty texts, and texts or items of fewer than five words,
have no shingles and match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import row_key, small_side, stored, text_of

WIDTH = 5
SIMILARITY = 0.8
BLOCKS = 16
RADIUS = BLOCKS - 1


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text_of(text)), r"[^\p{L}\p{N}]+"), "")


#: SQL for the hash and the weight of the shingle that starts at word ``i``.
_HASH = "xxhash64(" + ", ".join(f"words[i + {k}]" for k in range(WIDTH)) + ")"
_WEIGHT = " + ".join(f"length(words[i + {k}])" for k in range(WIDTH))


def _shingles(first: str, last: str, value: str) -> str:
    """SQL for an array over the shingles that start at words ``first`` to ``last``."""
    return f"if({last} < {first}, array(), transform(sequence({first}, {last}), i -> {value}))"


def _fingerprint(shingles: str) -> str:
    """SQL for the SimHash: a bit is set if the shingles that have it outweigh the others."""
    total = f"aggregate({shingles}, 0L, (sum, s) -> sum + if(shiftright(s.h, bit) & 1L = 1L, s.w, -s.w))"
    return f"aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(if({total} > 0, 1L, 0L), bit))"


def _blocks(fingerprint: str) -> str:
    """SQL for the numbered blocks of a fingerprint."""
    bits = 64 // BLOCKS
    return (f"transform(sequence(0, {BLOCKS - 1}), b -> named_struct('nth', b, "
            f"'bits', shiftright({fingerprint}, b * {bits}) & {(1 << bits) - 1}L))")


def _benchmark(items: DataFrame, item_id: str, text: str) -> DataFrame:
    worded = items.select(F.col(item_id).alias("item_id"), _words(text).alias("words"))
    value = f"named_struct('h', {_HASH}, 'w', bigint({_WEIGHT}))"
    shingled = worded.select("item_id", F.size("words").alias("n_words"),
                             F.expr(_shingles("0", f"size(words) - {WIDTH}", value)).alias("shingles"))
    shingled = shingled.where(F.size("shingles") > 0)
    return stored(shingled.withColumn("fingerprint", F.expr(_fingerprint("shingles"))), "benchmark")


def _passages(docs: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str,
              similarity: float) -> DataFrame:
    """The passages of ``find_passages``, with the key of the row as ``id``."""
    bench = _benchmark(items, item_id, item_text)
    anchors = stored(bench.select("n_words", F.posexplode("shingles.h").alias("offset", "h")).distinct(), "anchors")

    # Where a shared shingle lies, and so where a window that lines up with the item begins.
    worded = docs.select(row_key(id_column, text).alias("id"), _words(text).alias("words"))
    every = worded.select("id", F.posexplode(F.expr(_shingles("0", f"size(words) - {WIDTH}", _HASH))).alias("at", "h"))
    placed = every.join(small_side(anchors, row_bytes=48), "h").select(
        "id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("first_word"), "n_words")
    windows = stored(placed.groupBy("id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows")), "windows")

    # The fingerprints of those windows, from the whole text.
    hit = windows.withColumnRenamed("id", "hit_id").hint("shuffle_hash")
    found = docs.select(row_key(id_column, text).alias("id"), text_of(text).alias("text")).join(hit, F.col("id") == F.col("hit_id"))
    found = found.select("id", "windows", _words("text").alias("words"))
    value = f"named_struct('h', {_HASH}, 'w', bigint({_WEIGHT}))"
    last = f"least(w.first_word + w.n_words, size(words)) - {WIDTH}"
    each = f"transform(windows, w -> named_struct('at', w, 'shingles', {_shingles('w.first_word', last, value)}))"
    printed = found.select("id", F.explode(F.expr(each)).alias("window")).select("id", "window.at.*", "window.shingles")
    printed = stored(printed.where(F.size("shingles") > 0).withColumn("fingerprint", F.expr(_fingerprint("shingles"))), "fingerprints")

    # All pairs of equal length within the radius agree in a block.
    left = printed.select("id", "first_word", "n_words", "fingerprint", F.explode(F.expr(_blocks("fingerprint"))).alias("block"))
    right = bench.select("item_id", "n_words", F.col("fingerprint").alias("print"), F.explode(F.expr(_blocks("fingerprint"))).alias("block"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print")))
    near = left.join(right, ["n_words", "block"]).where(distance <= RADIUS)
    near = near.select("id", "first_word", "n_words", "item_id", distance.alias("distance")).distinct()

    both = near.join(printed.select(F.col("id").alias("own"), "first_word", "n_words", "shingles"),
                     ["first_word", "n_words"]).where(F.col("id") == F.col("own"))
    both = both.join(bench.select("item_id", F.col("shingles").alias("theirs")), "item_id")
    weight = "aggregate({}, 0L, (sum, s) -> sum + s.w)".format
    common = F.expr(weight("array_intersect(shingles, theirs)"))
    union = F.expr(weight("array_union(shingles, theirs)"))
    scored = both.withColumn("similarity", common / union).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("first_word", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("first_word")))
    return scored.groupBy("id", "item_id").agg(best.alias("best")).select("id", "item_id", "best.*")


def find_passages(docs: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``id, item_id, first_word, n_words, distance, similarity`` of each benchmark item found in a document.

    Different texts under a null or repeated id are documents of their own.
    """
    return _passages(docs, id_column, text, items, item_id, item_text, similarity).withColumnRenamed("id", "_row").select(
        F.col("_row.id").alias(id_column), "item_id", "first_word", "n_words", "distance", "similarity")


def drop_contaminated(docs: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaked = _passages(docs, id_column, text, items, item_id, item_text, SIMILARITY).select(F.col("id").alias("_row")).distinct()
    leaked = stored(leaked, "leaked")
    keyed = docs.withColumn("_row", row_key(id_column, text))
    return keyed.join(leaked.hint("shuffle_hash"), "_row", "left_anti").select(*docs.columns)
