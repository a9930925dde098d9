"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is a table of signed rows: +1 for an inserted document, -1 for a deleted
one, and both for a revised one, with its new and its old text.  Only the batch's documents
are tokenized; its sums are added to the totals.  A batch has an id and counts once, however
often it is committed: a known id is not written again, and if two commits of one id run at the same
time, totals read the one that began to write first.

Null sources and languages are groups of their own; null and empty texts have no tokens.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm.work import new_folder, text_of
from logsentry.session import path_exists, ship_package

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens", "characters")
DELTA = "source string, lang string, tokenizer string, documents long, tokens long, characters long, batch string, attempt string"


#: How texts are split before merging; the pattern that the ``.tiktoken`` rank files go with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str, split: str = SPLIT):
    """The byte-level encoding of a ``.tiktoken`` rank file."""
    import base64

    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of each text."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_ranks(path)
        for texts in batches:
            yield texts.map(lambda t: sum(len(encoding.encode_ordinary(p)) for p in pieces(t)))

    return counted(text)


def pieces(text: str, most: int = 1 << 20) -> Iterator[str]:
    """A long text in parts that end before a space between two letters, where no token crosses."""
    at = 0
    while len(text) - at > most:
        cut = text.find(" ", at + most)
        while cut > 0 and not (text[cut - 1].isalpha() and text[cut + 1:cut + 2].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def revisions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Signed rows that turn ``old`` into ``new``, both with unique ``key`` and equal columns."""
    row = F.struct(*[F.col(c) for c in old.columns])
    before, after = (t.select(F.col(key).alias("_key"), row.alias(name)) for t, name in ((old, "old"), (new, "new")))
    both = before.join(after, "_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    return both.select(F.explode(signed).alias("x")).where("x.row is not null").select("x.row.*", "x.sign")


class TokenRollup:
    """Additive token totals, stored as one small set of sums for each committed batch."""

    def __init__(self, spark: SparkSession, tokenizer: str, version: str, folder: str | None = None):
        self.spark, self.tokenizer, self.version = spark, tokenizer, version
        self.folder = folder or new_folder(spark, "token-rollup")

    def commit(self, batch: str, changes: DataFrame, text: str = "text", source: str = "source", lang: str = "lang") -> None:
        """Add the signed rows of ``changes``; without a ``sign`` column all of them are inserts.

        A batch that was committed before changes nothing, whatever it holds now.
        """
        if self._committed(batch):
            return
        ship_package(self.spark)
        sign = F.col("sign").cast("long") if "sign" in changes.columns else F.lit(1).cast("long")
        counted = changes.select(
            F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), sign.alias("documents"),
            count_tokens(text_of(text), self.tokenizer).alias("tokens"), F.length(text_of(text)).cast("long").alias("characters"))
        sums = counted.groupBy("source", "lang").agg(
            F.sum("documents").alias("documents"), F.sum(F.col("tokens") * F.col("documents")).alias("tokens"),
            F.sum(F.col("characters") * F.col("documents")).alias("characters"))
        delta = sums.select("source", "lang", F.lit(self.version).alias("tokenizer"), *SUMS,
                            F.lit(batch).alias("batch"), F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}").alias("attempt"))
        # One file, which appears whole or not at all.
        delta.coalesce(1).write.mode("append").parquet(self.folder)

    def _committed(self, batch: str) -> bool:
        if not path_exists(self.spark, self.folder):
            return False
        known = self.spark.read.schema(DELTA).parquet(self.folder)
        return not known.where((F.col("batch") == batch) & (F.col("tokenizer") == self.version)).isEmpty()

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens, characters`` over all committed batches."""
        deltas = self.spark.read.schema(DELTA).parquet(self.folder)
        counts = deltas.groupBy("tokenizer", "batch").agg(F.min("attempt").alias("attempt"))
        once = deltas.join(counts, ["tokenizer", "batch", "attempt"], "left_semi")
        return once.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents != 0 or tokens != 0")
