"""Secret scans over every version of every file, each distinct text scanned once.

Versions are content-addressed: the ledger records which text (by SHA-256) has been
scanned under which version of the rules, with its findings.  A scan reads only texts
that the ledger lacks, and joins the findings back to all paths that hold the text.
Everything is DataFrame expressions; matching is done by Spark's regular expressions.

A null text counts as empty.  Repeated rows each get their own result row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm.work import new_folder, text_of


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a pattern, the group that must be long enough, and that length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Change the version whenever a rule changes, so that stored texts are scanned anew.
RULES_VERSION = "2026-01"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # The rest of these two patterns is one unbroken run, so its length is part of the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Matches that are added up together.
BLOCK = 256

LEDGER = "blob string, rules string, spans array<struct<kind:string,start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches, from the lengths of the matches and of the text between them.

    Both sides stay code points, so the offsets are those of the text's characters.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
    )
    empty = F.lit([]).cast("array<struct<start:int,end:int,value:int>>")
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<array<struct<start:int,end:int,value:int>>>").alias("blocks"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.length(item["value"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # A list that grows is copied at each step, so matches are added up in blocks, and blocks in turn.
    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("spans")), step)
        return F.transform(F.array(inner), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")))[0]

    def blocks(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(matches, at, F.lit(BLOCK)))

    # Named through a list of one, so that the text is searched once and not for each block.
    cut = F.flatten(F.transform(F.array(found), blocks))
    spans = F.aggregate(cut, start, add_block, lambda state: F.flatten(state["blocks"]))
    kept = F.filter(spans, lambda s: s["value"] >= rule.least)
    return F.transform(kept, lambda s: F.struct(F.lit(rule.kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text by start, then by the order of the rules; null where there are none."""
    parts = []
    for rule in rules:
        parts.append(F.when(F.regexp_like(text, F.lit(rule.pattern)), _spans(text, rule)))
    some = F.array_compact(F.array(*parts))
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    keyed = F.transform(F.flatten(some), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


class BlobLedger:
    """Findings by text and rules version, appended to Parquet files in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "secret-ledger")

    def findings(self) -> DataFrame:
        """One row for each scanned text and rules version; a repeated scan of a text counts once."""
        if not self._has_files():
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.folder).dropDuplicates(["blob", "rules"])

    def _has_files(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files.exists(path)

    def scan(self, versions: DataFrame, text: str, path: str, rules: tuple[Rule, ...] = RULES,
             rules_version: str = RULES_VERSION) -> DataFrame:
        """Scan what is new in ``versions`` and return ``path, blob, spans`` for each of its rows.

        Only one row of each new text moves to a scanning task, chosen from narrow rows,
        so a text with millions of copies weighs as much as any other.
        """
        addressed = versions.select(F.col(path).alias("path"), F.sha2(text_of(text), 256).alias("blob"))
        known = self.findings().where(F.col("rules") == rules_version).select("blob") if self._has_files() else None
        chosen = addressed.groupBy("blob").agg(F.min("path").alias("path"))
        if known is not None:
            chosen = chosen.join(known, "blob", "left_anti")
        texts = versions.select(F.col(path).alias("path"), text_of(text).alias("text"))
        fresh = texts.join(chosen.hint("shuffle_hash"), texts["path"].eqNullSafe(chosen["path"]))
        fresh = fresh.where(F.sha2("text", 256) == F.col("blob"))
        found = fresh.select("blob", F.lit(rules_version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans"))
        found.write.mode("append").parquet(self.folder)
        # Texts without findings need no row in the join.
        hits = self.findings().where((F.col("rules") == rules_version) & (F.size("spans") > 0)).select("blob", "spans")
        return addressed.join(hits, "blob", "left")
