"""Writing results: CSV reports and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's CSV writer trims spaces and escapes quotes with backslashes by default;
# these options keep hostile paths and user agents byte for byte.  Every field is
# quoted, since the writer leaves a lone carriage return bare otherwise.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` to the new folder ``path`` as CSV with a header, also when it is empty.

    ``single_file`` gathers the rows in one task, so use it only for reports
    whose size is bounded (top-k tables, directory extracts).
    """
    out = df.coalesce(1) if single_file else df
    if out.isEmpty():
        # Without rows some plans have no partition, and so would write no header.
        out = df.sparkSession.createDataFrame([], df.schema).coalesce(1)
    out.write.options(**CSV_OPTIONS).csv(path)
