"""The layered table store.

A store is a root folder.  Every layer (raw, staging, marts, gold) is a
catalog database.  A table's files lie in a folder of their own for each
version, ``{root}/{layer}/{table}/{version}``, and a numbered record in
``{root}/{layer}/_versions/{table}`` names the folder.  Replacing a table writes
the new folder first and then adds one record, so readers find either the whole
old table or the whole new one, wherever a write stops.

The catalog entry is made from the latest record, so a new session (a restarted
job) finds every table again without a metastore.  Gold models are persistent
views over the staging tables.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesforge.session import unique_dir

# Configured namespace of each layer; the name is trimmed and used without
# prefix, and a layer configured with no name lands in the default namespace.
DEFAULT_LAYERS = {"raw": "raw", "staging": "staging", "marts": "marts", "gold": "gold"}

# Insert-only raw tables and the key they are bucketed by.  Every load
# anti-joins a batch against the stored keys; with the stored table bucketed
# by its key only the (small) batch is shuffled, never the stored history.
DEFAULT_BUCKETED = {
    "fct_transactions": "transaction_id",
    "fct_monthly_targets": "record_id",
    "fct_transactions_stream": "transaction_id",
    "workbook_transactions": "transaction_id",
}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def namespace_name(configured: str | None) -> str:
    """The database a layer lives in: its configured name trimmed, else ``default``."""
    name = (configured or "").strip()
    return name or "default"


@dataclass
class Store:
    """``bucket_count`` sets the buckets of a new insert-only raw table
    (default: the session's ``spark.sql.shuffle.partitions``).  It is recorded
    with the table, so every later load, in any session, uses the layout that
    the files have; :meth:`resize` fits it to the table's size."""

    spark: SparkSession
    root: str
    layers: dict[str, str | None] = field(default_factory=lambda: dict(DEFAULT_LAYERS))
    bucketed: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_BUCKETED))
    bucket_count: int | None = None
    _made: dict[tuple[str, str], list[str]] = field(default_factory=dict, repr=False)

    @classmethod
    def at_warehouse(cls, spark: SparkSession) -> "Store":
        """The store rooted at the session's warehouse folder."""
        return cls(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """A new, empty store in the shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, unique_dir(spark, "store"))

    # -- naming -----------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return namespace_name(self.layers.get(layer, layer))

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.namespace(layer)}/{table}"

    # -- catalog ----------------------------------------------------------
    def ensure_namespace(self, layer: str) -> str:
        """Create the layer's database if absent; returns its name."""
        ns = self.namespace(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
        return ns

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has a version, or files that a stream keeps writing."""
        return self.version(layer, table) is not None or self._files().exists(self._path(self.path(layer, table)))

    def bucket_key(self, layer: str, table: str) -> str | None:
        """The key a raw insert-only table is bucketed by, if any."""
        return self.bucketed.get(table) if layer == "raw" else None

    # -- versions ---------------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def version(self, layer: str, table: str) -> dict | None:
        """The latest record of a table: number, location, buckets, schema."""
        files, folder = self._files(), self._path(f"{self.root}/{self.namespace(layer)}/_versions/{table}")
        if not files.exists(folder):
            return None
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return None
        stream = files.open(self._path(f"{folder}/{max(numbers):012d}"))
        try:
            return json.loads(bytes(stream.readAllBytes())) | {"number": max(numbers)}
        finally:
            stream.close()

    def _publish(self, layer: str, table: str, location: str, buckets: int | None, schema: StructType) -> None:
        """Make the files in ``location`` the table, then remove versions that
        this store has written itself and that nobody should still be reading:
        all but the one before."""
        latest = self.version(layer, table)
        folder = f"{self.root}/{self.namespace(layer)}/_versions/{table}"
        draft, record = self._path(f"{folder}/.{uuid.uuid4().hex}"), self._path(f"{folder}/{latest['number'] + 1 if latest else 1:012d}")
        files = self._files()
        out = files.create(draft, False)
        out.write(bytearray(json.dumps({"location": location, "buckets": buckets, "schema": schema.json()}).encode()))
        out.close()
        if files.exists(record) or not files.rename(draft, record):
            raise OSError(f"{layer}.{table} was replaced by another job at the same time")
        made = self._made.setdefault((layer, table), [])
        made.append(location)
        while len(made) > 2:
            files.delete(self._path(made.pop(0)), True)

    def buckets(self, layer: str, table: str) -> int:
        """The bucket count of a bucketed table: as recorded, else the count a
        new table would get."""
        latest = self.version(layer, table)
        if latest is not None and latest["buckets"]:
            return latest["buckets"]
        return self.bucket_count or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _declare(self, name: str, location: str, key: str | None, buckets: int | None, schema: StructType) -> None:
        if key is None or not buckets:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
            )

    def _drop_entry(self, layer: str, table: str) -> None:
        """Drop a catalog entry (never files) that this store may replace."""
        ns, name = self.namespace(layer), self.qualified(layer, table)
        if self.spark.catalog.tableExists(f"{ns}.{table}"):
            kind = self.spark.catalog.getTable(f"{ns}.{table}").tableType
            if kind not in ("VIEW", "EXTERNAL"):
                raise RuntimeError(f"{ns}.{table} is a {kind} table not owned by this store")
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")

    def _registered_location(self, layer: str, table: str) -> str | None:
        ns = self.namespace(layer)
        if not self.spark.catalog.tableExists(f"{ns}.{table}") or self.spark.catalog.getTable(f"{ns}.{table}").tableType != "EXTERNAL":
            return None
        state = self.spark._jsparkSession.sessionState()
        return state.catalog().getTableMetadata(state.sqlParser().parseTableIdentifier(self.qualified(layer, table))).location().toString()

    def register(self, layer: str, table: str) -> str:
        """Point the catalog entry at the table's latest version.  An entry
        that does so already stays as it is, so reads don't disturb others."""
        self.ensure_namespace(layer)
        latest = self.version(layer, table) or {"location": self.path(layer, table), "buckets": None, "schema": None}
        known, wanted = self._registered_location(layer, table), self._path(latest["location"])
        if known is None or self._path(known).toUri().getPath() != wanted.toUri().getPath():
            self._drop_entry(layer, table)
            schema = StructType.fromJson(json.loads(latest["schema"])) if latest["schema"] else None
            self._declare(self.qualified(layer, table), latest["location"], self.bucket_key(layer, table), latest["buckets"], schema)
        else:  # another session, such as a stream's, may have added files
            self.spark.catalog.refreshTable(self.qualified(layer, table))
        return self.qualified(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        """The stored table; raises if it does not exist."""
        if not self.exists(layer, table):
            raise LookupError(f"table {self.namespace(layer)}.{table} does not exist in {self.root}")
        return self.spark.table(self.register(layer, table))

    def read_or_none(self, layer: str, table: str) -> DataFrame | None:
        return self.read(layer, table) if self.exists(layer, table) else None

    # -- writes -----------------------------------------------------------
    def _write_version(self, layer: str, table: str, df: DataFrame, buckets: int | None = None) -> None:
        key, location = self.bucket_key(layer, table), f"{self.path(layer, table)}/{uuid.uuid4().hex}"
        if key is None:
            buckets = None
            df.write.parquet(location)
        else:
            buckets = buckets or self.buckets(layer, table)
            self.ensure_namespace(layer)
            draft = f"{table}__{uuid.uuid4().hex}"
            self._declare(self.qualified(layer, draft), location, key, buckets, df.schema)
            try:
                df.repartition(buckets, key).write.insertInto(self.qualified(layer, draft))
            finally:
                self._drop_entry(layer, draft)
        self._publish(layer, table, location, buckets, df.schema)

    def overwrite(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's rows and schema with ``df``, which may read the
        table itself.  Until all files are complete, and if the write fails,
        readers find the old rows."""
        self._write_version(layer, table, df)
        return self.spark.table(self.register(layer, table))

    def append(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Append ``df``'s rows; creates the table when absent.  Rows of a
        bucketed table are hash-partitioned by its key first, so each task
        writes one bucket file."""
        latest = self.version(layer, table)
        if latest is None:
            self._write_version(layer, table, df)
        elif not latest["buckets"]:
            df.write.mode("append").parquet(latest["location"])
        else:
            name = self.register(layer, table)
            df.select(*self.spark.table(name).columns).repartition(latest["buckets"], self.bucket_key(layer, table)).write.insertInto(name)
        return self.spark.table(self.register(layer, table))

    def resize(self, layer: str, table: str, file_bytes: int = 128 << 20) -> DataFrame:
        """Rewrite a table that many small loads have written into files of
        about ``file_bytes``.  Rows stay as they are; a bucketed table gets as
        many buckets as files, and later loads keep to them."""
        stored = self.read(layer, table)
        size = self._files().getContentSummary(self._path(self.version(layer, table)["location"])).getLength()
        count = max(1, -(-size // file_bytes))
        if self.bucket_key(layer, table) is None:
            stored = stored.repartition(count)
        self._write_version(layer, table, stored, count)
        return self.spark.table(self.register(layer, table))

    def define_view(self, layer: str, name: str, sql: str) -> DataFrame:
        """Create or replace a persistent view in the layer's namespace."""
        ns = self.ensure_namespace(layer)
        if self.spark.catalog.tableExists(f"{ns}.{name}") and self.spark.catalog.getTable(f"{ns}.{name}").tableType != "VIEW":
            self._drop_entry(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
        return self.spark.table(self.qualified(layer, name))
