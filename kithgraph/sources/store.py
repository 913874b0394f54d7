"""Keyed Parquet tables with atomic multi-table transactions.

Data folders are immutable. An update writes only the changed rows to a new folder, and a small
manifest, written last, commits the new state. If a job fails at any point, readers therefore see
either the old snapshot or the new one. A store supports only one writer at a time.
"""

import copy
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.sources import files

# A table is compacted once it exceeds MAX_UPDATE_FOLDERS: into a new base if updates make up more than
# COMPACTION_THRESHOLD of its rows, otherwise into one update folder, so small batches never rewrite a large table.
MAX_UPDATE_FOLDERS = 8
COMPACTION_THRESHOLD = 0.25


class Store:
    def __init__(self, spark: SparkSession, path: str, purpose: dict | None = None):
        """Open a store. If given, `purpose` must match the value the store was created with."""
        self.spark, self.path = spark, path
        versions = [
            name
            for name in files.list_folder(spark, f"{path}/versions")
            if name[0].isdigit()
        ]
        self._manifest = (
            files.read_json(spark, f"{path}/versions/{versions[-1]}")
            if versions
            else {"version": 0, "batch_id": -1, "purpose": purpose, "tables": {}}
        )
        if purpose and purpose != self._manifest["purpose"]:
            raise ValueError(
                f"{path} was created for {self._manifest['purpose']}, not for {purpose}"
            )

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the store does not exist yet."""
        return self._manifest["version"]

    @property
    def batch_id(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["batch_id"]

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit the block's writes atomically. Uncommitted writes are visible only to this instance."""
        previous_manifest = copy.deepcopy(self._manifest)
        try:
            yield
            if batch_id is not None:
                self._manifest["batch_id"] = batch_id
            if self._manifest != previous_manifest:
                self._manifest["version"] += 1
                files.write_json(
                    self.spark,
                    f"{self.path}/versions/{self.version:012d}.json",
                    self._manifest,
                )
        except BaseException:
            self._manifest = previous_manifest
            raise

    def bind_stream(self, stream_id: str) -> None:
        """Record which stream the batch IDs belong to. Raise if already bound to a different stream."""
        with self.transaction():
            if self._manifest.setdefault("stream_id", stream_id) != stream_id:
                raise ValueError(
                    f"{self.path} follows stream {self._manifest['stream_id']}, not {stream_id}"
                )

    def declare(self, name: str, schema: StructType | str, key: Sequence[str]) -> None:
        """Register an empty table. Key columns must never be null."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        columns = [[field.name, field.dataType.simpleString()] for field in schema]
        self._manifest["tables"][name] = {
            "columns": columns,
            "key": list(key),
            "base": None,
            "updates": [],
        }

    def create(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Create or replace a table from `df` and return the stored table."""
        self.declare(name, df.schema, key)
        self._table(name)["base"] = self._write(name, df)
        return self.read(name)

    def upsert(self, name: str, df: DataFrame, deleted: str = "false") -> DataFrame:
        """Upsert `df`, which has one row per key, deleting keys that match the SQL predicate `deleted`.

        Returns the written rows, including any columns outside the table schema, for downstream use.
        """
        table = self._table(name)
        if table["base"] is None and not table["updates"] and deleted == "false":
            entry = table["base"] = self._write(name, df)
        else:
            updates_df = df.selectExpr(
                "*", f"{deleted} AS _deleted", f"{len(table['updates'])} AS _update"
            )
            entry = self._write(name, updates_df)
            if entry["rows"]:
                table["updates"].append(entry)
            if len(table["updates"]) > MAX_UPDATE_FOLDERS:
                self._compact(name)
        return self._scan(df.schema, [entry])

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table. Later updates do not affect the returned DataFrame."""
        table = self._table(name)
        column_names = [column for column, _ in table["columns"]]
        if table["base"]:
            base_df = self._scan(self._schema(name), [table["base"]])
        else:
            base_df = self.spark.range(0).selectExpr(
                *(f"CAST(null AS {dtype}) AS {c}" for c, dtype in table["columns"])
            )
        if not table["updates"]:
            return base_df
        unchanged_df = base_df.join(
            self._scan(self._schema(name), table["updates"]), table["key"], "left_anti"
        )
        return unchanged_df.select(*column_names).union(
            self._latest_updates(name).filter("NOT _deleted").select(*column_names)
        )

    def row_bound(self, name: str) -> int:
        """Return an upper bound on the table's row count from the manifest, without scanning data."""
        table = self._table(name)
        return sum(
            entry["rows"] for entry in [table["base"], *table["updates"]] if entry
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not in the current manifest. Delete them only once no reader uses an older snapshot."""
        tables = self._manifest["tables"]
        referenced = {
            entry["folder"]
            for table in tables.values()
            for entry in [table["base"], *table["updates"]]
            if entry
        }
        existing = (
            f"{name}/{folder}"
            for name in tables
            for folder in files.list_folder(self.spark, f"{self.path}/{name}")
        )
        return [
            f"{self.path}/{folder}" for folder in existing if folder not in referenced
        ]

    def _table(self, name: str) -> dict:
        return self._manifest["tables"][name]

    def _schema(self, name: str) -> str:
        return ", ".join(
            f"{column} {dtype}" for column, dtype in self._table(name)["columns"]
        )

    def _scan(self, schema: StructType | str, entries: list[dict]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{entry['folder']}" for entry in entries)
        )

    def _write(self, name: str, df: DataFrame) -> dict:
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self.path}/{folder}"
        )
        return {"folder": folder, **observation.get}

    def _latest_updates(self, name: str) -> DataFrame:
        table = self._table(name)
        updates_df = self._scan(
            f"{self._schema(name)}, _deleted boolean, _update int", table["updates"]
        )
        if len(table["updates"]) == 1:
            return updates_df
        value_struct = F.struct(
            *(column for column in updates_df.columns if column not in table["key"])
        )
        latest_df = updates_df.groupBy(*table["key"]).agg(
            F.max_by(value_struct, "_update").alias("_latest")
        )
        return latest_df.select(*table["key"], "_latest.*")

    def _compact(self, name: str) -> None:
        table = self._table(name)
        if sum(
            entry["rows"] for entry in table["updates"]
        ) > COMPACTION_THRESHOLD * self.row_bound(name):
            table["base"], table["updates"] = self._write(name, self.read(name)), []
        else:
            table["updates"] = [
                self._write(
                    name, self._latest_updates(name).withColumn("_update", F.lit(0))
                )
            ]
