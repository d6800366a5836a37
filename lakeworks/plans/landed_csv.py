"""Bronze table of the CSV records in landed files.

Every landed file is read as CSV, whatever its name.  A small reader turns a body
into numbered records (a line break inside quotes starts no record); Spark types
them.  Files without the expected header, and records that don't fit the columns,
go to a quarantine with the reason, so nothing is dropped silently.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.landing import LandingStore

HEADER = ["sku", "store", "qty", "unit_price", "note"]
RECORD_COLUMNS = ["source_id", "run_date", "out_path", "record", *HEADER]
PARSED_SCHEMA = "out_path string, record bigint, fields array<string>, reason string"
BATCH_RECORDS = 10_000
WHOLE = r"^\s*[+-]?\d+\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def records(body: bytes) -> Iterator[tuple[int | None, list[str] | None, str | None]]:
    """Number, fields and fault of each record after the header; a file that can't be used gives one fault without a number."""
    csv.field_size_limit(sys.maxsize)
    try:
        text = body.removeprefix(codecs.BOM_UTF8).decode()
    except UnicodeDecodeError:
        yield None, None, "not UTF-8"
        return
    rows = csv.reader(io.StringIO(text, newline=""), strict=True)
    number = 0
    while True:
        try:
            fields, fault = next(rows), None
        except StopIteration:
            break
        except csv.Error as error:
            fields, fault = None, f"not CSV: {error}"
        if number == 0 and fields != HEADER:
            yield None, None, fault or "another header"
            return
        if number:
            yield number, fields, fault
        number += 1
    if not number:
        yield None, None, "empty file"


def parse_files(files: DataFrame) -> DataFrame:
    """Records of ``files`` (out_path, body): typed columns, and ``reason`` where a file or record can't be used."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, body in zip(batch["out_path"], batch["body"]):
                found = []
                for record in records(bytes(body)):
                    found.append((path, *record))
                    if len(found) == BATCH_RECORDS:
                        yield pd.DataFrame(found, columns=["out_path", "record", "fields", "reason"]).astype({"record": "Int64"})
                        found = []
                yield pd.DataFrame(found, columns=["out_path", "record", "fields", "reason"]).astype({"record": "Int64"})

    text = {name: F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i, name in enumerate(HEADER)}
    whole = {c: text[c].try_cast("bigint") for c in ("store", "qty")}
    unfit = lambda c, pattern: text[c].isNotNull() & ~F.coalesce(text[c].rlike(pattern), F.lit(False))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.size("fields") != len(HEADER), F.format_string(f"%d fields, not {len(HEADER)}", F.size("fields"))))
    for c, value in whole.items():
        reason = reason.when(unfit(c, WHOLE) | (text[c].isNotNull() & value.isNull()), f"{c} is no whole number")
    reason = reason.when(unfit("unit_price", NUMBER), "unit_price is no number")
    folders = F.split("out_path", "/")  # raw/files/<source_id>/<run_date>/<file name>
    return files.select("out_path", "body").mapInPandas(parse, PARSED_SCHEMA).select(
        folders[2].alias("source_id"), F.to_date(folders[3]).alias("run_date"), "out_path", "record",
        text["sku"].alias("sku"), *[v.alias(c) for c, v in whole.items()], text["unit_price"].try_cast("double").alias("unit_price"),
        text["note"].alias("note"), "fields", reason.alias("reason"))


def load_landed_files(spark: SparkSession, store: LandingStore, table: str, quarantine: str) -> DataFrame:
    """Replace ``table`` by the records of every landed file and ``quarantine`` by what can't be used; returns the table.

    Both are rebuilt from the store, so loading again doubles nothing.
    """
    parsed = parse_files(store.read(spark)).checkpoint(eager=True)  # both tables come from one reading
    parsed.where("reason IS NULL").select(*RECORD_COLUMNS).write.mode("overwrite").parquet(table)
    parsed.where("reason IS NOT NULL").select("source_id", "run_date", "out_path", "record", "fields", "reason").write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(table)
