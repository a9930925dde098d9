"""Near duplicates by bottom-k sketches: components of documents whose shingle sets overlap.

One hash function orders all shingles; a document's sketch is the ``k`` least hashes of its
set.  The steps:

1. Documents with equal shingle sets form a class, and a class is handled as one document.
2. Inverted lists of the retained values show which classes share most of their sketch with
   others.  The rest cannot have a near duplicate and leave here.
3. In the lists of the classes that remain, each member is paired with a few pivots, and all
   members of short lists with each other, so a list of any length gives a number of pairs
   in proportion to it.
4. The sketch of a pair's union estimates its similarity and filters the pairs; the exact
   Jaccard similarity of the full sets confirms them.
5. Confirmed links merge classes.  Lists that still hold several components are searched
   once more with other pivots.
6. What the pivots missed is found by comparing members of different components directly.
   Similar sketches share so many values that they also share one of their rarest; so only
   the lists of each class's rarest values are read, but those in full, however long.

Every link is exact, and no pair is left out because of the length of its lists.  Sketches
are samples, so a pair right at the threshold is overlooked with a tiny probability.

A text of fewer words than the shingle width is one shingle; null and blank texts have none
and link with nothing.  Rows with a null or repeated id are judged by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.components import components
from logsentry.llm.shingles import mix, shingle_sets, slices
from logsentry.llm.work import likely_members, row_key, stored, text_of
from logsentry.session import ship_package

WIDTH = 5
SIMILARITY_PERCENT = 80
SKETCH = 128
#: Values of the sketch that decide whether a class can have a near duplicate at all.
HEAD = 32
#: How far below the threshold an estimate may lie: over four standard errors at each use.
HEAD_SLACK, SKETCH_SLACK = 0.36, 0.20
PIVOTS = 3
#: For each search by pivots, the length up to which all members of a list are paired.
SHORT_LISTS = (8, 32)
#: How far a share estimated from a whole sketch may lie below the true one: four standard errors.
SAMPLE_SLACK = 4 * (0.8 * 0.2 / SKETCH) ** 0.5
#: Members of a list that one task compares with the others.
BLOCK = 1024


def _sets(batches: Iterator[pa.RecordBatch], width: int, keep: int | None) -> Iterator[pa.RecordBatch]:
    """``id, class, n, values`` of ``id, text`` rows; ``keep`` bounds the values, least first."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for lo, hi in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False)):
            values, offsets = shingle_sets(texts.slice(lo, hi - lo), width)
            n = np.diff(offsets)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mix(values), out=sums[1:])
            classes = mix(sums[offsets[1:]] - sums[offsets[:-1]] + n.astype(np.uint64)).view(np.int64)
            if keep is not None:
                rank = np.arange(len(values)) - np.repeat(offsets[:-1], n)
                values, offsets = values[rank < keep], np.concatenate(([0], np.cumsum(np.minimum(n, keep))))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(lo, hi - lo), pa.array(classes), pa.array(n), lists], names=["id", "class", "n", "vals"])


def shingle_table(docs: DataFrame, id_column: str, text: str, width: int, keep: int | None = None) -> DataFrame:
    """``id, class, n, vals``: each row's class, set size, and its least or all shingle hashes."""
    rows = docs.select(F.col(id_column).alias("id"), text_of(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ship_package(docs.sparkSession)
    return rows.mapInArrow(lambda batches: _sets(batches, width, keep), f"id {kind}, class long, n long, vals array<long>")


def _across(values: DataFrame, of: str, **about: Column) -> DataFrame:
    """The rows whose value ``v`` occurs with several ``of``, and what ``about`` says of each value's list.

    The rows are shuffled once, while a join with aggregated lists would shuffle them twice.
    """
    about = {"lo": F.min(of), "hi": F.max(of)} | about
    return values.withColumns({name: one.over(Window.partitionBy("v")) for name, one in about.items()}).where("lo < hi").drop("lo", "hi")


def _promising(heads: DataFrame, similarity: float) -> DataFrame:
    """``class, rep``: the classes that share enough of their sketch with others, and a row of each."""
    # Copies are one class, so that large groups of them do not make long lists.
    classes = heads.groupBy("class").agg(F.first("n").alias("n"), F.first("vals").alias("vals"))
    shared = _across(classes.select("class", "n", F.explode("vals").alias("v")), "class")
    least = (similarity - HEAD_SLACK) * F.least("n", F.lit(HEAD))
    chosen = shared.groupBy("class", "n").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least).select("class")
    return heads.join(chosen, "class", "left_semi").groupBy("class").agg(F.min("id").alias("rep"))


def _listed(sets: DataFrame) -> DataFrame:
    """``class, n, v, own``: the retained values that classes share, and how many each class has alone."""
    retained = sets.select("class", "n", F.explode(F.slice("vals", 1, SKETCH)).alias("v"))
    listed = stored(_across(retained, "class"), "shared-values")
    own = listed.groupBy("class").agg((F.least(F.first("n"), F.lit(SKETCH)) - F.count(F.lit(1))).alias("own"))
    return listed.join(own, "class")


def _candidates(values: DataFrame, seed: int, short: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` of classes with different roots that stand in one inverted list and whose sizes allow the similarity."""
    # One pivot is the class with the fewest values of its own, from which others tend to derive.
    # The rest are arbitrary: exclusive-or with a constant shuffles the order of the classes.
    keys = mix(np.arange(seed * PIVOTS + 1, seed * PIVOTS + PIVOTS + 1, dtype=np.uint64)).view(np.int64)
    orders = [F.col("class").bitwiseXOR(F.lit(int(key))) for key in keys]
    one = ["class", "root", "n"]
    firsts = {"hub": F.min(F.struct("own", orders[0].alias("order"), *one))}
    firsts |= {f"p{i}": F.min(F.struct(order.alias("order"), *one)) for i, order in enumerate(orders)}
    pivots = F.array_distinct(F.array(*[F.struct(*[f"{first}.{name}" for name in one]) for first in firsts]))
    ranked = values.withColumn("nth", F.row_number().over(Window.partitionBy("v").orderBy("class")))
    brief = F.collect_list(F.when(F.col("nth") <= short, F.struct(*one)))  # all members of a short list
    member = _across(ranked, "root", size=F.count(F.lit(1)), brief=brief, **firsts)
    member = member.select(*one, F.when(F.col("size") <= short, F.col("brief")).otherwise(pivots).alias("others"))
    apart = F.filter("others", lambda other: (other["root"] != F.col("root")) & (
        100 * F.least(other["n"], "n") >= percent * F.greatest(other["n"], "n")))
    pairs = member.select("class", F.explode(apart).alias("other"))
    return pairs.select(F.least("class", "other.class").alias("a"), F.greatest("class", "other.class").alias("b")).distinct()


def _remaining(values: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a < b`` of classes with different roots that can reach the similarity.

    Linked classes share ``percent`` of each one's values at least.  With different roots, those are
    values that cross components, so a class with fewer of them has no link left to find.  Of the
    others, the least frequent crossing values are looked up: two sets that share enough values
    also share one when each leaves out the rest of its values but for the allowed difference.
    """
    bounds = [F.min("root").alias("lo"), F.max("root").alias("hi")]
    size = F.least("n", F.lit(SKETCH))
    least = F.when(F.col("n") <= SKETCH, percent / 100).otherwise(percent / 100 - SAMPLE_SLACK) * size
    open_classes = _across(values, "root").groupBy("class", "root", "n").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least)
    open_classes = stored(open_classes.select("class", "root"), "open-classes")

    every = sets.join(open_classes, "class").select("class", "root", "n", F.explode("vals").alias("v"))
    listed = _across(every, "root", length=F.count(F.lit(1))).groupBy("class", "root", "n").agg(F.sort_array(F.collect_list(F.struct("length", "v"))).alias("all"))
    # Values inside one component come first in the order, and pairs with other components cannot share them.
    # They also bound the size of a partner: both sets' crossing values must hold what the two share.
    inner = F.col("n") - F.size("all")
    taken = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - inner).cast("int")
    largest = F.floor(F.size("all") * (100 + percent) / percent) - F.col("n")
    rare = listed.withColumns({"taken": taken, "largest": largest, "inner": inner}).where("taken > 0").select(
        "class", "root", "n", "largest", "inner", F.posexplode(F.slice("all", F.lit(1), F.col("taken"))["v"]).alias("nth", "v"))
    rare = stored(rare, "rare-values")
    smallest = rare.groupBy("v").agg(F.min("n").alias("smallest"), *bounds).where("lo < hi").select("v", "smallest")
    rare = stored(rare.join(smallest, "v").where("smallest <= largest"), "rare-values")
    # The smallest partner in sight tells how much a class must share, and so how many of its values are enough.
    partners = rare.groupBy("class").agg(F.min("smallest").alias("partner"))
    shares = F.ceil((F.col("n") + F.greatest("partner", F.ceil(F.col("n") * percent / 100))) * percent / (100 + percent))
    rare = stored(rare.join(partners, "class").where(F.col("nth") < F.col("n") - shares + 1 - F.col("inner")).drop("partner", "smallest"), "rare-values")

    # Of two members with different roots, one at least is outside the list's largest component.
    groups = rare.groupBy("v", "root").agg(F.count(F.lit(1)).alias("size"))
    mains = groups.groupBy("v").agg(F.max_by("root", F.struct("size", "root")).alias("main"), *bounds,
                                    F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    member = rare.join(mains.where("lo < hi").select("v", "main", "blocks"), "v")
    inside = member.select("v", F.pmod("class", "blocks").cast("int").alias("block"), "class", "root", "n", "largest", "main")
    outside = member.where("root != main").select(
        "v", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("class").alias("other"),
        F.col("root").alias("other_root"), F.col("n").alias("other_n"), F.col("largest").alias("other_largest"))
    close = (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")) & F.expr("n <= other_largest and other_n <= largest")
    once = F.expr("root != other_root and (root = main or class < other)")
    pairs = inside.join(outside, (inside["v"] == outside["v"]) & (inside["block"] == outside["block"]) & once & close)
    return pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def _both(pairs: DataFrame, sets: DataFrame, values) -> DataFrame:
    for side in ("a", "b"):
        own = sets.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), values.alias(f"of_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _links(pairs: DataFrame, sets: DataFrame, percent: int, sketch: int = SKETCH // 2, slack: float = SKETCH_SLACK) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    sized = _both(pairs, sets, F.slice("vals", 1, sketch)).where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, sketch)
    common = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), "least"))
    likely = sized.withColumn("least", union).where(common >= (percent / 100 - slack) * F.size("least")).select("a", "b")
    full = _both(stored(likely, "likely-pairs"), sets, F.col("vals"))
    full = full.withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    return full.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _verdicts(docs: DataFrame, id_column: str, text: str, width: int, similarity_percent: int) -> DataFrame:
    """``row, n, keeper`` for each row: its key, its set size, and the key of the row that stays for it."""
    docs = docs.select(row_key(id_column, text).alias("row"), F.col(text).alias("text"))
    heads = stored(shingle_table(docs, "row", "text", width, HEAD), "sketch-heads")
    chosen = stored(_promising(heads, similarity_percent / 100), "promising")

    texts = likely_members(docs, F.xxhash64("row"), chosen.select(F.xxhash64("rep").alias("key")))
    sets = shingle_table(texts, "row", "text", width).select("class", "n", "vals").dropDuplicates(["class"])
    sets = stored(sets.join(chosen.select("class"), "class", "left_semi"), "shingle-sets")
    values = stored(_listed(sets), "retained-values")

    links = roots = docs.sparkSession.createDataFrame([], "a long, b long, node long, root long")
    links, roots = links.select("a", "b"), roots.select("node", "root")
    for search, short in enumerate((*SHORT_LISTS, None)):
        rooted = values.join(roots, values["class"] == roots["node"], "left").select(
            "class", "n", "own", "v", F.coalesce("root", "class").alias("root"))
        if short is None:
            new = _links(_remaining(rooted, sets, similarity_percent), sets, similarity_percent, SKETCH, SAMPLE_SLACK)
        else:
            new = _links(_candidates(rooted, search, short, similarity_percent), sets, similarity_percent)
        new = stored(new, "near-links")
        if not new.isEmpty():
            links = links.unionByName(new)
            roots = components(links)

    member = heads.join(roots, heads["class"] == roots["node"], "left").select(
        heads["id"], "n", F.coalesce("root", "class").alias("root"))
    linked = member.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))  # combined before the shuffle
    return member.join(linked, "root", "left").select(
        F.col("id").alias("row"), "n", F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("keeper"))


def near_duplicates(docs: DataFrame, id_column: str, text: str, width: int = WIDTH,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for each row; the least id of a component stays.

    Rows that repeat both the id and the text are all marked alike.
    """
    return _verdicts(docs, id_column, text, width, similarity_percent).select(
        F.col("row.id").alias(id_column), F.col("n").alias("n_shingles"), F.col("keeper.id").alias("component_id"),
        (F.col("row") == F.col("keeper")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str, text: str, width: int = WIDTH,
                         similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each component, columns unchanged."""
    verdicts = _verdicts(docs, id_column, text, width, similarity_percent).groupBy("row", "keeper").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("rows"))
    # Rows may repeat an id together with its text.
    other, repeated = F.col("row") != F.col("keeper"), (F.col("n") > 0) & (F.col("rows") > 1)
    marked = stored(verdicts.where(other | repeated).select(F.col("row").alias("_row"), other.alias("_drop")), "near-copies")
    keyed = docs.withColumn("_row", row_key(id_column, text))
    kept = keyed.join(marked.hint("shuffle_hash"), "_row", "left_anti")
    twice = marked.where("not _drop").select("_row")
    if not twice.isEmpty():
        kept = kept.unionByName(keyed.join(twice, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)
