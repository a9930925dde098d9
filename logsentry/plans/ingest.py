"""Loading log documents: raw JSON parsing, quarantine, and merging into a flat table.

Raw bodies are read with an explicit schema.  The fields whose shape varies
between exporters (``@timestamp`` as text or epoch milliseconds, ``url`` as an
object or a bare string, ``host.name`` as a list or a single string, numbers
sent as strings) are declared as ``VARIANT`` and resolved by their runtime type,
so no shape silently turns into null.  Documents that are not JSON objects or
lack a usable event time go to a quarantine table with the reason.

Merging by document id is an anti-join on the target's ids followed by an
append: copies of a document are identical, so a re-delivered or re-run batch
adds nothing and the table is unchanged.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.timewin import between_half_open
from logsentry.session import dataset_dir, path_exists, report_dir, use_utc
from logsentry.sources.waf import FLAT_COLUMNS, flat_logs, read_table

RAW_BODY_SCHEMA = (
    "`@timestamp` variant, "
    "client struct<ip string, geo struct<country_iso_code string>>, "
    "host struct<name variant>, "
    "url variant, "
    "user_agent struct<original string>, "
    "http struct<request struct<method string, referrer string, bytes variant>, "
    "response struct<status_code variant, bytes variant>>, "
    "waf struct<log_type string, attack_description string, response_timetaken variant, server_time variant>"
)
# Date, time, fraction, and the offset's sign, hours and minutes; seconds and the offset's minutes may be absent.
ISO_TIME_RE = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:[.,]\d{1,9})?)?(?:[Zz]|([+-])(\d{2}):?(\d{2})?)$"
# Milliseconds of the years 1 to 9999; other numbers are no event times.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
INGEST_COLUMNS = [
    "doc_id", "ts", "client_ip", "country", "host_names", "url_path", "url_query", "method", "referrer",
    "request_bytes", "status_code", "response_bytes", "user_agent", "log_type", "attack_description",
    "response_time", "server_time", "index_name", "received_at",
]
REJECT_COLUMNS = ["doc_id", "index_name", "received_at", "reason", "body"]


def _kind(v: Column) -> Column:
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def _number(v: Column, to: str) -> Column:
    """A JSON number, or a numeric string, as ``to``; anything else is null."""
    return F.try_variant_get(v, "$", to)


def event_time(v: Column) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset (to UTC), or epoch milliseconds."""
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    millis = F.try_variant_get(v, "$", "double")
    part = [F.regexp_extract(text, ISO_TIME_RE, i) for i in range(6)]
    second = F.when(part[2] == "", ":00").otherwise(F.replace(part[2], F.lit(","), F.lit(".")))
    offset = F.when(part[3] == "", "Z").otherwise(F.concat(part[3], part[4], F.lit(":"), F.rpad(part[5], 2, "0")))
    from_text = F.when(text.rlike(ISO_TIME_RE), F.try_to_timestamp(F.concat(part[1], second, offset)))
    # A conversion outside these bounds would end the job.
    from_number = F.timestamp_micros(F.when(millis.between(*EPOCH_MILLIS), F.round(millis * 1000)).cast("bigint"))
    return F.when(kind == "STRING", from_text).when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE",
                                                              "FLOAT") | kind.startswith("DECIMAL"), from_number)


def parse_raw_docs(raw: DataFrame) -> DataFrame:
    """All raw rows with the parsed fields, the event time and a reject reason (null when loadable)."""
    is_object = F.try_parse_json("body").isNotNull() & F.col("body").rlike(r"^\s*\{")
    parsed = raw.select("doc_id", "index_name", "received_at", "body", is_object.alias("__obj"),
                        F.from_json("body", RAW_BODY_SCHEMA).alias("j"))
    url = F.col("j.url")
    url_kind = _kind(url)
    names = F.col("j.host.name")
    names_kind = _kind(names)
    ts = event_time(F.col("j.`@timestamp`"))
    return parsed.select(
        "doc_id", "index_name", "received_at", "body",
        F.when(~F.col("__obj"), F.lit("invalid_json")).when(ts.isNull(), F.lit("bad_timestamp")).alias("reason"),
        ts.alias("ts"),
        F.col("j.client.ip").alias("client_ip"),
        F.col("j.client.geo.country_iso_code").alias("country"),
        F.when(names_kind.startswith("ARRAY"), F.try_variant_get(names, "$", "array<string>"))
        .when(names_kind == "STRING", F.array(F.try_variant_get(names, "$", "string"))).alias("host_names"),
        F.when(url_kind.startswith("OBJECT"), F.coalesce(F.try_variant_get(url, "$.path", "string"), F.lit("")))
        .when(url_kind == "STRING", F.try_variant_get(url, "$", "string")).alias("url_path"),
        F.when(url_kind.startswith("OBJECT"), F.try_variant_get(url, "$.query", "string")).alias("url_query"),
        F.col("j.http.request.method").alias("method"),
        F.col("j.http.request.referrer").alias("referrer"),
        _number(F.col("j.http.request.bytes"), "bigint").alias("request_bytes"),
        _number(F.col("j.http.response.status_code"), "int").alias("status_code"),
        _number(F.col("j.http.response.bytes"), "bigint").alias("response_bytes"),
        F.col("j.user_agent.original").alias("user_agent"),
        F.col("j.waf.log_type").alias("log_type"),
        F.col("j.waf.attack_description").alias("attack_description"),
        _number(F.col("j.waf.response_timetaken"), "double").alias("response_time"),
        _number(F.col("j.waf.server_time"), "double").alias("server_time"),
    )


def split_raw_docs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejects), each once per doc_id."""
    parsed = parse_raw_docs(raw.dropDuplicates(["doc_id"]))
    rows = parsed.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return rows, rejects


def ingest_raw_docs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the raw documents into a flat table at ``target``, a new one by default, and return its rows.

    Documents that cannot be loaded go to a table of the same name with ``-rejects`` added.
    """
    use_utc(spark)
    target = target or report_dir(spark, root, "ingest_raw_docs")
    load_raw_docs(spark, read_table(spark, root, "raw_docs"), target, f"{target}-rejects")
    return spark.read.parquet(target).select(*INGEST_COLUMNS)


def raw_doc_rejects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return split_raw_docs(read_table(spark, root, "raw_docs"))[1]


def load_raw_docs(spark: SparkSession, raw: DataFrame, target: str, quarantine: str) -> None:
    """Merge the loadable rows into ``target`` and the rejects into ``quarantine``, by doc_id."""
    rows, rejects = split_raw_docs(raw)
    merge_by_doc_id(spark, rows, target)
    merge_by_doc_id(spark, rejects, quarantine)


def merge_by_doc_id(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Add the batch's documents that the target lacks; one row per doc_id.

    Copies of a document are identical, so keeping the stored row equals
    replacing it, and re-running a batch leaves the table unchanged.  Rows that
    a broken-off write left in the target count as stored.
    """
    batch = batch.dropDuplicates(["doc_id"])
    if path_exists(spark, target):
        known = spark.read.schema(batch.schema).parquet(target).select("doc_id")
        batch = batch.join(known, "doc_id", "left_anti")
    batch.write.mode("append").parquet(target)


def index_batches(events: DataFrame) -> list[Column]:
    """Batches of an export by ingest day, as ranges of the stored time that the scan can skip by."""
    days = [r.d for r in events.select(F.to_date("ingest_ts").alias("d")).distinct().orderBy("d").collect()]
    starts = [datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in days]
    return [between_half_open(F.col("ingest_ts"), start, start + timedelta(days=1)) for start in starts]


def index_waf_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the export into a flat table keyed by doc_id, one merge per ingest day."""
    use_utc(spark)
    target = target or dataset_dir(spark, root, "waf_index")
    events = read_table(spark, root, "waf_events")
    for batch in index_batches(events):
        merge_by_doc_id(spark, flat_logs(events.where(batch)), target)
    return spark.read.parquet(target).select(*FLAT_COLUMNS)

