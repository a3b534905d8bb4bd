"""Result tables in the session's catalog.

A :class:`ResultStore` is a database whose tables lie below one folder. Each
result table is a view over tables that Spark wrote. An upsert writes only the
parts whose keys changed to a new table and then replaces the view, which the
catalog does in one step: a reader sees the old or the new contents, never a
mix. Appended rows become a partition of their own, so rows that several
writers append at the same moment are all kept.

The catalog has to last as long as the results are needed. Sessions with a
shared metastore find them again; Spark's in-memory catalog forgets them with
the session. One writer at a time is assumed for replacing and upserting a
table. Tables that a view no longer reads are kept for readers that still do;
dropping them is left to the operator.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.merge import keep_lowest, merge_by_key

# The result tables the jobs maintain, with their columns.
KNOWN_TABLES = {
    "streaming_top_qty": "sku STRING, total_qty BIGINT",
    "batch_top_qty": "sku STRING, total_qty BIGINT",
    "streaming_top_revenue": "sku STRING, total_revenue DOUBLE",
    "batch_top_revenue": "sku STRING, total_revenue DOUBLE",
    "performance_metrics": (
        "id BIGINT, processing_type STRING, execution_time DOUBLE, recorded_at TIMESTAMP_NTZ"
    ),
}

_PART, _ADDED = "_part", "_added"


class ResultStore:
    """Result tables below the folder ``root``; see the module documentation.

    ``seed_dir`` may hold ``<name>.parquet`` files of known tables, such as an
    earlier run left behind: they are the first contents of these tables and are
    never written to. ``parts`` is how finely upserted tables are divided: a few
    for small tables, some hundreds where a part would pass a gigabyte. Stay with
    one number for the life of a store.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None, parts: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        self.parts = parts
        label = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower()
        self.database = f"{label}_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        self._open = False
        self._found: set[str] = set()

    # -- reading --------------------------------------------------------------

    def _prepare(self) -> None:
        if not self._open:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
            self._open = True

    def exists(self, name: str) -> bool:
        """Whether the table can be read; a seed table gets its view at the first look."""
        if name in self._found:
            return True
        found = self.spark.catalog.databaseExists(self.database) and self.spark.catalog.tableExists(f"{self.database}.{name}")
        if not found and self.seed_dir and name in KNOWN_TABLES:
            self._prepare()
            try:
                self._switch(name, {f"parquet.`{self.seed_dir}/{name}.parquet`": None})
            except AnalysisException:  # there is no such seed table
                return False
            return True
        if found:
            self._found.add(name)
        return found

    def read(self, name: str) -> DataFrame:
        """The current contents of table ``name``; KeyError if there is none."""
        if not self.exists(name):
            raise KeyError(f"no table {name!r} in result store {self.root}")
        return self.spark.table(f"{self.database}.{name}")

    def _sources(self, name: str) -> dict[str, list[int] | None]:
        """What the view of ``name`` reads, as its comment says: tables with their parts, or None for all of a table."""
        if not self.exists(name):
            return {}
        return json.loads(self.spark.catalog.getTable(f"{self.database}.{name}").description)

    # -- writing --------------------------------------------------------------

    def _switch(self, name: str, sources: dict[str, list[int] | None]) -> None:
        """Let the view of ``name`` read ``sources`` from now on."""
        hidden = {_PART, _ADDED}
        columns = ", ".join(f"`{c}`" for c in self.spark.table(next(reversed(sources))).columns if c not in hidden)
        selects = [
            f"SELECT {columns} FROM {source}" + ("" if parts is None else f" WHERE {_PART} IN ({', '.join(map(str, parts))})")
            for source, parts in sources.items()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{name} COMMENT '{json.dumps(sources)}' AS {' UNION ALL '.join(selects)}"
        )
        self._found.add(name)

    def _write(self, name: str, rows: DataFrame) -> str:
        self._prepare()
        table = f"{self.database}.{name}_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").mode("errorifexists")
        (writer.partitionBy(_PART) if _PART in rows.columns else writer).saveAsTable(table)
        return table

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the new contents of ``name``."""
        self._switch(name, {self._write(name, rows): None})

    def append(self, name: str, rows: DataFrame, label: str | None = None) -> None:
        """Add ``rows`` to ``name`` without rewriting it (cast to the table's columns).

        Rows that other writers add before or meanwhile stay in the table. Of
        several appends with the same ``label`` only the first succeeds.
        """
        if not self.exists(name):
            self.replace(name, rows.limit(0))
        fields = self.read(name).schema
        sources = self._sources(name)
        # Simultaneous first appends find the same name, since it follows from what is there.
        seen = json.dumps({source: parts for source, parts in sources.items() if not source.endswith(_ADDED)})
        added = f"{self.database}.{name}_{hashlib.sha256(seen.encode()).hexdigest()[:10]}{_ADDED}"
        if added not in sources:
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {added} ({columns}, {_ADDED} STRING) USING parquet PARTITIONED BY ({_ADDED})"
            )
            self._switch(name, {added: None} | sources)
        part = uuid.uuid4().hex
        path = f"{self.root}/{name}_rows/{part}"
        rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields]).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {added} ADD PARTITION ({_ADDED} = '{label or part}') LOCATION '{path}'")

    def upsert(
        self, name: str, updates: DataFrame, keys: list[str], lowest: list[str] | None = None, part: Column | None = None
    ) -> None:
        """Merge ``updates`` into ``name`` by ``keys``, rewriting only the parts that hold one of the keys.

        An update replaces the row with its key (see ``merge_by_key``). With
        ``lowest`` the row that is lowest in these columns stays instead, be it
        the stored or the new one. ``part`` is a whole number that follows from
        the keys; rows with close numbers should be updated together. By default
        keys are spread evenly. ``updates`` is read more than once: pass a written
        table rather than an expensive plan.
        """
        number = F.xxhash64(*[F.col(f"`{key}`").cast("string") for key in keys]) if part is None else part
        spread = lambda rows: rows.withColumn(_PART, F.pmod(number, F.lit(self.parts)).cast("int"))
        sources = self._sources(name)
        updates = spread(updates)
        changed = sorted(row[0] for row in updates.select(_PART).distinct().collect())
        if not changed and sources:
            return
        stored = None
        if any(parts is None for parts in sources.values()):  # not divided yet
            stored, sources = spread(self.read(name)), {}
        elif sources:
            touched = {source: [p for p in parts if p in changed] for source, parts in sources.items()}
            for source, parts in touched.items():
                if parts:
                    rows = self.spark.table(source).where(F.col(_PART).isin(parts))
                    stored = rows if stored is None else stored.unionByName(rows)
        merged = updates
        if stored is not None:
            merged = keep_lowest(stored, updates, keys, lowest) if lowest else merge_by_key(stored, updates, keys)
        new = self._write(name, merged.hint("rebalance", _PART))
        written = changed if sources or stored is None else list(range(self.parts))
        kept = {source: [p for p in parts if p not in changed] for source, parts in sources.items()}
        self._switch(name, {source: parts for source, parts in kept.items() if parts} | {new: written or [0]})

    def upsert_many(self, merges: dict[str, tuple[DataFrame, list[str]]], parallel: int = 8) -> None:
        """Upsert several tables at the same time; ``merges`` maps a name to ``(updates, keys)``."""
        self._prepare()
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(merges)))) as pool:
            for done in [pool.submit(self.upsert, name, *merge) for name, merge in merges.items()]:
                done.result()

    def ensure(self, name: str, ddl: str) -> bool:
        """Create ``name`` empty with columns ``ddl`` if it is missing; True if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], ddl))
        return True


def ensure_result_tables(store: ResultStore, names: Iterable[str] | None = None) -> DataFrame:
    """Create the missing known result tables; list the columns of all of them.

    Existing tables keep their columns and data; unknown names are ignored.
    Returns ``table_name, column_name, data_type`` (an upper-case SQL type
    name) for the tables as they exist afterwards.
    """
    wanted = [n for n in (names or KNOWN_TABLES) if n in KNOWN_TABLES]
    rows = []
    for name in wanted:
        store.ensure(name, KNOWN_TABLES[name])
        for f in store.read(name).schema.fields:
            rows.append((name, f.name, f.dataType.simpleString().upper()))
    return store.spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, data_type STRING"
    )


def append_run_metric(
    store: ResultStore, processing_type: str, execution_time: float
) -> DataFrame:
    """Append one timed run to ``performance_metrics`` and return the log.

    The new row gets an id above every existing id and ``recorded_at`` set
    to the time of the append (a timestamp without time zone). The catalog takes
    each id once; a run logged at the same moment gets the next one.
    """
    name = "performance_metrics"
    store.ensure(name, KNOWN_TABLES[name])
    while True:
        run = (store.read(name).agg(F.max("id")).first()[0] or 0) + 1
        row = store.spark.createDataFrame(
            [(run, processing_type, float(execution_time))],
            "id BIGINT, processing_type STRING, execution_time DOUBLE",
        ).withColumn("recorded_at", F.localtimestamp())
        try:
            store.append(name, row, label=str(run))
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
        else:
            return store.read(name)
