"""Alert payloads in bounded chunks, and their delivery to a webhook.

Records are given their exact position in the report order (see
``with_global_ordinal``), cut into chunks of consecutive records, and each
chunk becomes one JSON object ``{"anomaly": kind, "data": [records]}``.  A
chunk holds at most ``chunk_size`` records, so no group grows with the input.
Nulls are written as JSON null, never omitted.
"""

from __future__ import annotations

import hashlib
import hmac
import time

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.operators.ranking import with_global_ordinal

CHUNK_SIZE = 500
JSON_OPTIONS = {"ignoreNullFields": "false"}


class DeliveryError(RuntimeError):
    """A payload that the receiver kept refusing."""


def alert_payloads(records: DataFrame, kind: str, order: list[Column], chunk_size: int = CHUNK_SIZE,
                   hidden: tuple | list = ()) -> DataFrame:
    """One row per chunk: ``chunk`` (from 0) and ``payload`` (JSON text, without the ``hidden`` columns)."""
    fields = [c for c in records.columns if c not in hidden]
    ordered = with_global_ordinal(records, order, "__pos")
    chunks = (ordered.withColumn("chunk", F.floor(F.col("__pos") / chunk_size).cast("int"))
              .groupBy("chunk")
              .agg(F.sort_array(F.collect_list(F.struct(F.col("__pos"), F.struct(*fields).alias("r")))).alias("items")))
    payload = F.to_json(F.struct(F.lit(kind).alias("anomaly"), F.transform("items", lambda i: i["r"]).alias("data")),
                        JSON_OPTIONS)
    return chunks.select("chunk", payload.alias("payload"))


def signature(payload: str, key: bytes) -> str:
    """HMAC-SHA256 of the payload, hex encoded."""
    return hmac.new(key, payload.encode(), hashlib.sha256).hexdigest()


def deliver(payloads: DataFrame, transport, key: bytes, attempts: int = 5, pause: float = 1.0) -> DataFrame:
    """Send every payload with a ``signature`` header; one status row per payload.

    ``transport(body, headers) -> status`` is called on the executors.  A call that fails or is
    not answered with 2xx is repeated after a pause that doubles each time.  A payload that is
    still refused after ``attempts`` calls raises ``DeliveryError``: Spark reruns the task, and
    in the end the job fails instead of losing the alert.  Delivery is thus at least once, and
    receivers should de-duplicate by signature.  Other columns are kept.
    """
    if not key:
        raise ValueError("a signing key is needed")
    kept = [f for f in payloads.schema.fields if f.name != "payload"]

    def post(body: str) -> tuple[int, int, str]:
        headers = {"Content-Type": "application/json", "signature": signature(body, key)}
        status = None
        for tried in range(attempts):
            if tried:
                time.sleep(pause * 2 ** (tried - 1))
            try:
                status = int(transport(body, headers))
            except OSError:
                status = None
            if status is not None and 200 <= status < 300:
                return status, tried + 1, headers["signature"]
        raise DeliveryError(f"payload {headers['signature']} refused {attempts} times, last status {status}")

    def send(batches):
        for pdf in batches:
            sent = pd.DataFrame([post(body) for body in pdf["payload"]], columns=["status", "attempts", "signature"])
            yield pd.concat([pdf[[f.name for f in kept]].reset_index(drop=True), sent], axis=1)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return payloads.mapInPandas(send, schema + "status int, attempts int, signature string")
