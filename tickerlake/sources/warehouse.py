"""The six stored tables, kept as Parquet files written in committed batches.

Layout under ``root``::

    <table>/created/            empty Parquet file carrying the schema (create_tables)
    <table>/b<batch>-a<try>/    rows a batch appended (one folder per write attempt)
    _commits/b<batch>.json      what the batch wrote: path, row count and largest key per table; paths of side outputs
    _snapshot_keys.json         largest keys of the snapshot tables, recorded on first use

A batch's folders become visible to readers only when its commit file is
published (written under a temporary name, then renamed into place), so the outputs of one batch (for example news and their sentiments)
appear together or not at all. A batch that was staged but never committed is
found again by ``pending_batch`` and finished by the next run; its complete
outputs are kept and only missing ones are written, in a new attempt folder,
so nothing is removed. Rows loaded before the warehouse existed can be
supplied as a read-only snapshot folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.sources import fs
from tickerlake.sources.landed import read_stored_snapshot, table_path

COMMIT_FIELDS = ["batch_id", "table_name", "path", "rows_added", "max_key"]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot
        self._commit_files: dict[str, dict] = {}  # by file name; a published file never changes
        self._listed = False
        self._staged_outputs: dict[int, dict[str, str]] = {}

    # ----- commits -------------------------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _published(self) -> list[dict]:
        """The content of all commit files, oldest batch first; each file is read once."""
        if not self._listed:
            for name in fs.list_names(self.spark, self._commit_dir()):
                if name.endswith(".json") and name not in self._commit_files:
                    self._commit_files[name] = json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{name}"))
            self._listed = True
        return [self._commit_files[name] for name in sorted(self._commit_files)]

    def commits(self) -> list:
        """Committed (batch_id, table_name, path, rows_added, max_key) records; a small metadata list."""
        rows = [Row(**r) for published in self._published() for r in published["tables"]]
        return sorted(rows, key=lambda r: (r.batch_id, r.table_name))

    def committed_batches(self) -> list[int]:
        return sorted({r.batch_id for r in self.commits()})

    def rows_added(self, batch_id: int) -> dict[str, int]:
        return {r.table_name: r.rows_added for r in self.commits() if r.batch_id == batch_id and r.path}

    # ----- reading -------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        if self.snapshot is not None and read_stored_snapshot(self.spark, self.snapshot, name) is not None:
            return True
        if fs.exists(self.spark, f"{self.root}/{name}/created"):
            return True
        return any(r.table_name == name for r in self.commits())

    def table(self, name: str) -> DataFrame:
        """All committed rows of a stored table (snapshot rows first)."""
        schema = schemas.STORED[name]
        parts = []
        if self.snapshot is not None:
            base = read_stored_snapshot(self.spark, self.snapshot, name)
            if base is not None:
                parts.append(base)
        paths = [r.path for r in self.commits() if r.table_name == name and r.path]
        if paths:
            parts.append(self.spark.read.schema(schema).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)

    def found_schema(self, name: str) -> StructType:
        """The schema that a stored table's files carry; the table must exist."""
        places = [table_path(self.snapshot, name)] if self.snapshot is not None else []
        places += [f"{self.root}/{name}/created", *(r.path for r in self.commits() if r.table_name == name and r.path)]
        return self.spark.read.parquet(next(p for p in places if fs.exists(self.spark, p))).schema

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STORED}

    # ----- writing -------------------------------------------------------------------------
    def create_tables(self) -> list[str]:
        """Create every missing stored table empty; returns the names created."""
        created = []
        for name, schema in schemas.STORED.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{self.root}/{name}/created")
                created.append(name)
        return created

    def next_batch_id(self) -> int:
        self._listed = False  # other runs may have committed meanwhile
        pending = self.pending_batch()
        return pending if pending is not None else self._unused_batch_id()

    def _reserved(self) -> dict[str, int]:
        """Batches that belong to a named piece of input, by its name."""
        names = [n.rsplit("-b", 1) for n in fs.list_names(self.spark, f"{self.root}/_reserved") if "-b" in n]
        return {label: int(batch) for label, batch in names}

    def _unused_batch_id(self) -> int:
        return max([0, *self.committed_batches(), *self._staged_batches(), *self._reserved().values()]) + 1

    def reserve_batch(self, label: str) -> int | None:
        """The batch for a named piece of input, the same on every call; None once it is committed."""
        self._listed = False  # other runs may have committed meanwhile
        batch_id = self._reserved().get(label)
        if batch_id is None:
            batch_id = self._unused_batch_id()
            fs.write_text_atomically(self.spark, f"{self.root}/_reserved/{label}-b{batch_id}", label)
        return None if batch_id in self.committed_batches() else batch_id

    def _attempts(self, batch_id: int, name: str) -> list[str]:
        prefix = f"b{batch_id:09d}-a"
        return [n for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith(prefix)]

    def staged(self, batch_id: int, name: str) -> str | None:
        """The complete staged output of a table for a batch, if any."""
        for attempt in self._attempts(batch_id, name):
            path = f"{self.root}/{name}/{attempt}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def stage(self, batch_id: int, name: str, make_rows) -> str:
        """Write a batch's rows for one table unless a complete output is already staged.

        ``make_rows`` is a callable returning the DataFrame, so a finished output
        is not recomputed when an interrupted batch is completed.
        """
        done = self.staged(batch_id, name)
        if done is not None:
            return done
        attempt = len(self._attempts(batch_id, name)) + 1
        path = f"{self.root}/{name}/b{batch_id:09d}-a{attempt}"
        make_rows().select(*schemas.STORED[name].fieldNames()).write.parquet(path)
        return path

    def stage_output(self, batch_id: int, name: str, make_rows) -> str:
        """Write a side output of a batch (rejects, failed payloads, load counts) once."""
        folder = f"{self.root}/_outputs/{name}"
        prefix = f"b{batch_id:09d}-a"
        attempts = [n for n in fs.list_names(self.spark, folder) if n.startswith(prefix)]
        path = next((f"{folder}/{n}" for n in attempts if fs.exists(self.spark, f"{folder}/{n}/_SUCCESS")), None)
        if path is None:
            path = f"{folder}/{prefix}{len(attempts) + 1}"
            make_rows().write.parquet(path)
        self._staged_outputs.setdefault(batch_id, {})[name] = path
        return path

    def outputs(self, name: str) -> list[str]:
        """The folders of a side output that committed batches wrote, as their commit files name them."""
        return [published["outputs"][name] for published in self._published() if name in published["outputs"]]

    def _staged_batches(self) -> set[int]:
        staged = set()
        for name in schemas.STORED:
            for entry in fs.list_names(self.spark, f"{self.root}/{name}"):
                if entry.startswith("b") and "-a" in entry:
                    staged.add(int(entry[1:].split("-a")[0]))
        return staged

    def pending_batch(self) -> int | None:
        """A batch with staged outputs but no commit, left by an interrupted loading run."""
        taken = {*self.committed_batches(), *self._reserved().values()}
        return min(self._staged_batches() - taken, default=None)

    def commit(self, batch_id: int, paths: dict[str, str], known: dict[str, int] | None = None) -> dict[str, int]:
        """Make a batch's staged outputs visible together; returns rows added per table.

        Row counts not given in ``known`` are read from the staged files in one job.
        """
        known = known or {}
        tagged = [
            self.spark.read.schema(schemas.STORED[name]).parquet(path).select(
                F.lit(name).alias("table_name"), F.col(schemas.KEY_COLUMN[name]).alias("key")
            )
            for name, path in paths.items()
        ]
        counts = {name: known.get(name, 0) for name in paths}
        top = {name: None for name in paths}
        if tagged:
            summary = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
                F.count(F.lit(1)).alias("n"), F.max("key").alias("top")
            )
            for row in summary.collect():
                counts[row.table_name] = known.get(row.table_name, row.n)
                top[row.table_name] = row.top
        rows = [(batch_id, name, path, counts[name], top[name]) for name, path in paths.items()]
        rows.append((batch_id, "_batch", "", 0, None))  # marks the batch even when it wrote no table
        records = [dict(zip(COMMIT_FIELDS, r)) for r in rows]
        name, published = f"b{batch_id:09d}.json", {"tables": records, "outputs": self._staged_outputs.pop(batch_id, {})}
        fs.write_text_atomically(self.spark, f"{self._commit_dir()}/{name}", json.dumps(published))
        self._commit_files[name] = published
        return counts

    def _snapshot_max_ids(self) -> dict[str, int]:
        """Largest keys of the snapshot tables, computed once and kept in ``_snapshot_keys.json``."""
        if self.snapshot is None:
            return {}
        path = f"{self.root}/_snapshot_keys.json"
        if fs.exists(self.spark, path):
            return json.loads(fs.read_text(self.spark, path))
        parts = []
        for name, key in schemas.KEY_COLUMN.items():
            base = read_stored_snapshot(self.spark, self.snapshot, name)
            if base is not None:
                parts.append(base.agg(F.max(key).alias("max_id")).select(F.lit(name).alias("table_name"), "max_id"))
        found = {r.table_name: int(r.max_id or 0) for r in reduce(DataFrame.unionByName, parts).collect()} if parts else {}
        fs.write_text_atomically(self.spark, path, json.dumps(found))
        return found

    def max_ids(self) -> dict[str, int]:
        """Every stored table's largest key (0 when empty), from the snapshot's recorded maxima and
        the commit records, without scanning the tables."""
        found = {name: 0 for name in schemas.STORED}
        for name, value in self._snapshot_max_ids().items():
            found[name] = max(found[name], value)
        for r in self.commits():
            if r.path and r.max_key is not None:
                found[r.table_name] = max(found[r.table_name], int(r.max_key))
        return found

    def max_id(self, name: str) -> int:
        """The table's largest key, 0 when empty."""
        return self.max_ids()[name]
