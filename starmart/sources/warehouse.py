"""Warehouse tables in the Spark catalog, stored as Parquet.

Each table is an external catalog table whose data lives in a version folder
``<database location>/<table>/<version>``. A write goes to a new version
folder and is published by pointing the table at it in one catalog update, so
readers see the previous contents or the new ones, never part of a write. A
run that stops part-way leaves only an unpublished folder behind, and a rerun
needs no cleanup. Appends add files to the current version.

Layout comes from the table's :class:`~starmart.schema.TableSpec`:

* ``bucket_by``: bucketed on that column (the fact and ``artists`` share the
  bucket count, so their join needs no shuffle), sorted within buckets;
* ``sort_by`` without buckets: range-partitioned and sorted, so Parquet
  min/max statistics let key lookups skip files;
* ``replicated``: statistics are computed after the write, so joins broadcast
  the table when, and only when, its measured size is under the threshold.

Required columns are checked inside the write: a NULL fails the job before
anything is published.

Several tables can change together: ``stage`` stores each new version unseen, and
``publish`` first stores the list of them, then points the tables at them one by
one. A run that stops before the list is stored has changed nothing; after that,
``recover`` completes the list, so the tables always end up at one run's rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import SPECS, TableSpec

DEFAULT_BUCKETS = 16  # the fewest that are used unless a count is given
BUCKET_BYTES = 512 * 1024 * 1024  # stored bytes of the source that one bucket should take
PENDING = "pending_versions"  # tables that a run is publishing together
# Upper bound of in-memory bytes per stored (compressed Parquet) byte.
EXPANSION = 8


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _plain(path: str) -> str:
    """A folder's path without the scheme, which catalogs write in several ways."""
    return re.sub(r"^[a-z0-9]+:/+", "/", path).rstrip("/")


class StopRun(RuntimeError):
    """Raised to stop a run after a named step (used to exercise restarts)."""


def enforce_required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job on a NULL in any required column of ``spec``."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in spec.required:
            msg = f"NULL in required column {spec.name}.{f.name}"
            c = F.coalesce(c, F.raise_error(F.lit(msg)).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Warehouse:
    """A database of warehouse tables in the session catalog."""

    def __init__(self, spark: SparkSession, database: str = "starmart",
                 location: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self._given_buckets = buckets
        self._buckets = buckets
        ddl = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
        if location:
            ddl += f" LOCATION '{location}'"
        spark.sql(ddl)
        info = {r[0]: r[1] for r in
                spark.sql(f"DESCRIBE DATABASE {_quote(database)}").collect()}
        self.location = info.get("Location", location or "").rstrip("/")
        self._made: set[str] = set()  # version folders written through this object

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "starmart",
              buckets: int | None = None) -> "Warehouse":
        """A new, empty database with a unique name (one per job run)."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}", buckets=buckets)

    # -- catalog ------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str, bucketed: bool = True) -> DataFrame:
        """The current contents of table ``name``.

        A bucketed table is read bucket by bucket (one task per bucket), which
        lets joins and aggregations on the bucket column skip the shuffle. If
        one key holds a large share of the rows, its bucket is one large task;
        ``bucketed=False`` reads the same files as plain splittable Parquet
        instead, for aggregations that pre-aggregate before any shuffle.
        """
        if bucketed:
            return self.spark.table(self.qualified(name))
        return self.spark.read.parquet(self.current_location(name))

    def current_location(self, name: str) -> str:
        """The folder holding the current version of table ``name``."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return next(str(r[1]) for r in rows if r[0] == "Location")

    def drop(self, name: str) -> None:
        """Remove ``name`` from the catalog; its data folders are left alone."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def create_empty(self, spec: TableSpec) -> None:
        """Create ``spec`` as an empty table unless it exists (DDL only)."""
        if self.exists(spec.name):
            return
        path = self._new_version(spec.name)
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}"
                         for f in spec.schema.fields)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY ({_quote(spec.bucket_by)})"
            if spec.sort_by:
                layout += " SORTED BY (" + ", ".join(_quote(c) for c in spec.sort_by) + ")"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {self.qualified(spec.name)} ({cols}) USING parquet"
                       f"{layout} LOCATION '{path}'")

    @property
    def buckets(self) -> int:
        """The bucket count that all bucketed tables share: the one given, else that of
        the stored tables, else the default."""
        if self._buckets is None:
            stored = [self._bucket_count(s.name) for s in SPECS.values()
                      if s.bucket_by and self.exists(s.name)]
            self._buckets = next(filter(None, stored), DEFAULT_BUCKETS)
        return self._buckets

    def fit_buckets(self, source: str, bucket_bytes: int = BUCKET_BYTES) -> int:
        """Choose the bucket count by the stored size of table ``source``, before all
        bucketed tables are written anew from it; a count given by the user stays.

        Counts are powers of two, so that they change only when the data doubles.
        """
        if self._given_buckets is None:
            self.spark.sql(f"ANALYZE TABLE {self.qualified(source)} COMPUTE STATISTICS NOSCAN")
            wanted = -(-(self.size_in_bytes(source) or 0) // bucket_bytes)
            self._buckets = max(DEFAULT_BUCKETS, 1 << max(wanted - 1, 0).bit_length())
        return self.buckets

    def _bucket_count(self, name: str) -> int | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r[0] == "Num Buckets":
                return int(r[1])
        return None

    # -- writing ------------------------------------------------------------
    def _writer(self, spec: TableSpec, df: DataFrame):
        if spec.bucket_by:
            # Rows are dealt by the bucket column, then adaptive execution sizes the
            # writing tasks from the measured data: a hot key gets as many as it
            # needs, and small tables get few.
            writer = df.hint("rebalance", F.col(spec.bucket_by)).write.bucketBy(
                self.buckets, spec.bucket_by)
            if spec.sort_by:
                writer = writer.sortBy(*spec.sort_by)
            return writer
        if spec.sort_by:
            keys = [F.col(c).asc_nulls_first() for c in spec.sort_by]
            return df.repartitionByRange(*keys).sortWithinPartitions(*keys).write
        return df.write

    def write(self, spec: TableSpec, df: DataFrame, mode: str = "overwrite",
              check_required: bool = True) -> None:
        """Write ``df`` as table ``spec.name``; ``mode`` is overwrite or append.

        With ``check_required`` a NULL in a required column fails the write.
        """
        if mode == "append" and self.exists(spec.name):
            self._writer(spec, self._fitted(spec, df, check_required)).mode("append") \
                .format("parquet").saveAsTable(self.qualified(spec.name))
        elif mode in ("overwrite", "append"):
            self._swap(spec.name, self.stage(spec, df, check_required))
        else:
            raise ValueError(f"unknown write mode {mode}")
        self._measure(spec.name)

    @staticmethod
    def _fitted(spec: TableSpec, df: DataFrame, check_required: bool) -> DataFrame:
        return enforce_required(df, spec) if check_required else df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def _measure(self, name: str) -> None:
        """Refresh the statistics of a replicated table."""
        if name in SPECS and SPECS[name].replicated:
            # File sizes only (no scan): enough to bound the table's size.
            self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS NOSCAN")

    def _new_version(self, name: str) -> str:
        path = f"{self.location}/{name}/{uuid.uuid4().hex[:16]}"
        self._made.add(path)
        return path

    def stage(self, spec: TableSpec, df: DataFrame, check_required: bool = True) -> str:
        """Store ``df`` as a new version of ``spec.name`` that readers don't see yet.

        Returns the name of the catalog table that holds it until it is published.
        """
        path = self._new_version(spec.name)
        staged = f"{spec.name}__{path.rpartition('/')[2]}"
        (self._writer(spec, self._fitted(spec, df, check_required)).mode("error").format("parquet")
         .option("path", path).saveAsTable(self.qualified(staged)))
        return staged

    def _swap(self, name: str, staged: str) -> None:
        """Point table ``name`` at the rows of ``staged``; may be repeated after a stop."""
        if not self.exists(staged):
            return
        target = self.qualified(name)
        if self.exists(name) and self._bucket_count(name) == self._bucket_count(staged):
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{self.current_location(staged)}'")
            self.drop(staged)
            self.spark.sql(f"REFRESH TABLE {target}")
        else:
            self.drop(name)
            self.spark.sql(f"ALTER TABLE {self.qualified(staged)} RENAME TO {target}")

    def publish(self, staged: dict[str, str], stop_after: str | None = None) -> None:
        """Make the staged versions (table name: staged name) current, all of them.

        ``stop_after`` ends the run after that table, to exercise restarts.
        """
        (self.spark.createDataFrame(list(staged.items()), "table_name string, staged string")
         .coalesce(1).write.option("path", self._new_version(PENDING))
         .saveAsTable(self.qualified(PENDING)))
        self.recover(stop_after)

    def recover(self, stop_after: str | None = None) -> None:
        """Complete the publication of a run that stopped within it, if there is one."""
        if not self.exists(PENDING):
            return
        for name, staged in self.read(PENDING).collect():
            self._swap(name, staged)
            self._measure(name)
            if name == stop_after:
                raise StopRun(f"run stopped after {name}")
        self.drop(PENDING)

    def remove_replaced(self) -> list[str]:
        """Delete the version folders that this object wrote and no table uses any more.

        Versions that a stopped run staged but never published count as unused.
        Returns the other unused version folders of the tables: earlier runs wrote them,
        so they are left for their owner to delete.
        """
        tables = [t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]
        for staged in [t for t in tables if "__" in t]:
            self.drop(staged)
            tables.remove(staged)
        used = {_plain(self.current_location(t)) for t in tables}
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsc.hadoopConfiguration()
        made, left = {_plain(p) for p in self._made}, []
        for name in {*tables, PENDING}:
            folder = hadoop.Path(f"{self.location}/{name}")
            store = folder.getFileSystem(conf)
            for found in (store.listStatus(folder) if store.exists(folder) else []):
                path = _plain(found.getPath().toString())
                if path not in used and path in made:
                    store.delete(found.getPath(), True)
                elif path not in used:
                    left.append(path)
        return left

    # -- reading helpers ----------------------------------------------------
    def size_in_bytes(self, name: str) -> int | None:
        """The measured size of a table from its catalog statistics, if any."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r[0] == "Statistics" and r[1]:
                return int(str(r[1]).split(" bytes")[0])
        return None

    def replica(self, name: str, max_bytes: int) -> DataFrame:
        """Table ``name`` marked for broadcast if its measured size fits.

        The statistics hold compressed file bytes; they are scaled by
        ``EXPANSION`` to bound the table's size in memory.
        """
        size = self.size_in_bytes(name)
        df = self.read(name)
        if size is not None and size * EXPANSION <= max_bytes:
            return F.broadcast(df)
        return df

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of each named table, counted by Spark."""
        parts = [self.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
