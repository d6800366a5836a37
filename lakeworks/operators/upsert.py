"""A keyed table that upserts append to.

Each upsert writes the changed rows only, as a folder of its own, and commits by
adding it to a list in a small state file; readers take the latest version of each
key.  When the list gets long, one ordinary write of the current table replaces it.

A stop before the commit leaves an unused folder and the previous state; merging the
same changes again gives the same table.  The state file also carries callers' marks
(what has been merged so far), so that a restart goes on from the last commit.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.operators.dedup import latest_per_key
from lakeworks.sources import storage

STATE_FILE = "_table_state.json"
FOLDERS = 256  # read together at most, before the current table is written anew
BATCH = "upsert_batch"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], version: str):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.version = version

    @property
    def state_path(self) -> str:
        return storage.join(self.root, STATE_FILE)

    def state(self) -> dict:
        return storage.read_json(self.state_path, default=None) or {"commit": 0, "folders": [], "marks": {}, "schema": None}

    def marks(self) -> dict:
        return self.state()["marks"]

    def read(self) -> DataFrame | None:
        """The latest version of every key; None before the first upsert."""
        state = self.state()
        return self._latest(state) if state["folders"] else None

    def upsert(self, changes: DataFrame, marks: dict | None = None) -> dict:
        """Merge ``changes`` (same columns as the table) and commit; returns the new state."""
        return self._commit(self._write(latest_per_key(changes, self.key, self.version)), changes.schema, marks or {})

    def upsert_in_turn(self, changes: DataFrame, batch: Column, marks: dict[str, dict]) -> None:
        """Merge ``changes`` batch by batch, each with its own commit; one job writes them all.

        ``batch`` names every row's batch; ``marks`` has the batches in turn, each with what to note at its commit.
        """
        folder = self._write(changes.withColumn(BATCH, batch).hint("rebalance", BATCH), BATCH)
        for name, notes in marks.items():
            self._commit(f"{folder}/{BATCH}={name}", changes.schema, notes)

    def _commit(self, folder: str, schema: T.StructType, marks: dict) -> dict:
        state = self.state()
        state |= {"folders": [*state["folders"], folder], "schema": schema.json(), "marks": state["marks"] | marks, "commit": state["commit"] + 1}
        if len(state["folders"]) > FOLDERS:
            state["folders"] = [self._write(self._latest(state))]
        storage.write_json(self.state_path, state)
        return state

    def _latest(self, state: dict) -> DataFrame:
        stored = self.spark.read.schema(T.StructType.fromJson(json.loads(state["schema"]))).parquet(
            *[storage.join(self.root, f) for f in state["folders"]])
        return latest_per_key(stored, self.key, self.version)

    def _write(self, rows: DataFrame, *by: str) -> str:
        folder = f"part-{uuid.uuid4().hex}"
        rows.write.partitionBy(*by).parquet(storage.join(self.root, folder))
        return folder
