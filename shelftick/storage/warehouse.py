"""A directory of Parquet tables, registered as one database in the Spark catalog."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.config import REPORT_TIME, utc_now
from shelftick.functions.text import quote_identifier, sql_text
from shelftick.operators.frames import create_report_df
from shelftick.schemas import to_ddl
from shelftick.storage.folders import HadoopPath
from shelftick.storage.scratch import new_scratch_path
from shelftick.storage.tables import Table

MARKER_FILE = "_shelftick_warehouse"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARQUET_SUFFIX = ".parquet"
GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")

# A partition spec: maps each partition column to its value as a string.
Partition = Mapping[str, str]
# A collection of dates, or a DataFrame with a date column that is evaluated only when needed.
Days = Collection[date] | DataFrame


def days_of(days: Days, column: str = "partition_date") -> set[date]:
    """Return the distinct dates in `days`. Their low cardinality makes them safe to collect."""
    if isinstance(days, DataFrame):
        return {day for (day,) in days.select(column).dropna().distinct().collect()}
    return set(days)


def filter_by_days(
    df: DataFrame, days: Collection[date], column: str = "partition_date"
) -> DataFrame:
    """Filter `df` to the given dates with a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return df.where(f"{column} IN ({date_literals})" if days else "false")


class Warehouse:
    """Reads and writes declared tables under `location`, always matching columns by name.

    The directory must be new, empty or an existing warehouse, so unrelated data is never
    overwritten. Rows are overwritten and expired only through Spark's table commands. `now` sets
    a fixed load timestamp; by default each load uses the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        database: str | None = None,
        now: datetime | None = None,
        must_exist: bool = False,
    ) -> None:
        self.spark = spark
        self.location = HadoopPath(spark, str(location))
        location_hash = hashlib.sha256(str(self.location).encode()).hexdigest()[:16]
        self.database = database or f"shelftick_{location_hash}"
        self._now = now
        self._created: set[str] = set()
        self._views: set[str] = set()
        self._catalog_lock = Lock()
        self._claim_folder(must_exist)
        self._claim_database()

    @classmethod
    def temporary(cls, spark: SparkSession, now: datetime = REPORT_TIME) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, new_scratch_path(spark, "warehouse"), now=now)

    def now(self) -> datetime:
        """Return the load timestamp: the fixed time if set, otherwise the current UTC time."""
        return self._now or utc_now()

    def name_of(self, table: Table) -> str:
        """Return the table's fully qualified SQL name."""
        return f"`{self.database}`.`{table.name}`"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in storage, whichever session created it."""
        return (self.location / table.name).exists()

    def table_names(self) -> list[str]:
        """List all tables from any writer, stored as directories or `NAME.parquet` files.

        Excludes metadata entries (prefixed with `_` or `.`) and views, which are not persisted.
        """
        entries = self.location.entries()
        table_entries = (
            name for name in entries if entries[name] or name.endswith(PARQUET_SUFFIX)
        )
        return sorted({name.removesuffix(PARQUET_SUFFIX) for name in table_entries})

    def read_undeclared(self, name: str) -> DataFrame:
        """Read one of `table_names`, inferring its schema. A table without data files is empty."""
        path = self.location / name
        if not path.exists():
            path = self.location / f"{name}{PARQUET_SUFFIX}"
        if path.has_data():
            return self.spark.read.parquet(
                GLOB_METACHARACTERS.sub(r"\\\g<0>", str(path))
            )
        qualified_name = f"`{self.database}`.{quote_identifier(name)}"
        if self.spark.catalog.tableExists(qualified_name):
            return self.spark.table(qualified_name)
        return self.spark.range(0).drop("id")

    def create(self, table: Table) -> str:
        """Create the table if it does not exist and return its fully qualified name.

        Without a persistent catalog, this registers any files written by an earlier session.
        """
        name = self.name_of(table)
        with self._catalog_lock:
            if table.name not in self._created and not self.spark.catalog.tableExists(
                name
            ):
                self._register(table)
            self._created.add(table.name)
        return name

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents in declared column order."""
        return self.spark.table(self.create(table)).select(*table.columns)

    def read_days(self, table: Table, days: Days) -> DataFrame:
        """Read the current files for `days`. They are listed once, and Spark knows their size.

        This includes files from writes that were interrupted before updating the catalog.
        """
        base_path = self.location / table.name
        date_column = table.partition_by[-1]
        partition_dirs = self._folders(table)
        requested_days = (
            set(map(str, days_of(days, date_column))) if partition_dirs else ()
        )
        paths = [
            path for path in partition_dirs if path.rpartition("=")[2] in requested_days
        ]
        if not paths:
            return create_report_df(self.spark, [], to_ddl(table.columns))
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", str(base_path)
        )
        return reader.parquet(*paths).select(*table.columns)

    def partitions(self, table: Table) -> list[Partition]:
        """List the table's partitions using only catalog metadata."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.create(table)}").collect()
        return [
            dict(map(unquote, segment.split("=")) for segment in p.split("/"))
            for (p,) in rows
        ]

    def days(self, table: Table) -> set[date]:
        """Return the dates that have a partition directory in a date-partitioned table."""
        values = {path.rpartition("=")[2] for path in self._folders(table)}
        return set(map(date.fromisoformat, values - {NULL_PARTITION}))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._insert(table, df, overwrite=False)

    def unseen(
        self,
        table: Table,
        df: DataFrame,
        days: Days | None = None,
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Return the rows of `df` whose `key` (default: the table's key) is not in the table.

        In a date-partitioned table, rows with the same key must share a date, because only the
        dates in `df` are read. Pass those dates as `days`, if known, to avoid an extra scan.
        """
        key = list(key or table.key)
        days = df if days is None else days
        if not key:
            return df
        existing_df = (
            self.read_days(table, days) if table.partition_by else self.read(table)
        )
        return df.join(existing_df.select(key), key, "left_anti")

    def append_unseen(
        self,
        table: Table,
        df: DataFrame,
        days: Days | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Append only rows with new keys, so retried or resumed calls are idempotent."""
        self.append(table, self.unseen(table, df, days, key))
        self.find_partitions(table)

    def find_partitions(self, table: Table) -> None:
        """Recover partitions from writes that were interrupted before updating the catalog."""
        if table.partition_by and len(self._folders(table)) > len(
            self.partitions(table)
        ):
            self.spark.catalog.recoverPartitions(self.name_of(table))

    def replace(self, table: Table, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Set `gathered` to skip the shuffle if `df` is clustered by partition, as stored tables are.
        """
        self._insert(table, df, overwrite=True, gathered=gathered)

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Days,
        *,
        gathered: bool = False,
        **static_spec: str,
    ) -> None:
        """Overwrite `days` with `df` as their complete result, leaving other dates unchanged.

        Existing partitions for `days` that have no rows in `df` are dropped. `static_spec` sets
        the table's other partition columns and restricts the overwrite to those values.
        """
        df = df.withColumns({name: F.lit(value) for name, value in static_spec.items()})
        stale_partitions = [
            p for p in self.partitions(table) if static_spec.items() <= p.items()
        ]
        if stale_partitions:
            run_days = set(map(str, days_of(days)))
            stale_partitions = [
                p for p in stale_partitions if p["partition_date"] in run_days
            ]
        if stale_partitions:
            partitions_df = (
                table.conform(df, self.now()).select(*table.partition_by).distinct()
            )
            incoming = {tuple(map(str, row)) for row in partitions_df.collect()}
            stale_partitions = [
                p for p in stale_partitions if tuple(p.values()) not in incoming
            ]
        self.replace(table, df, gathered=gathered)
        self.drop_partitions(table, stale_partitions)

    def replace_within_days(
        self,
        table: Table,
        df: DataFrame,
        days: Days,
        spare: Callable[[DataFrame], DataFrame],
        *,
        gathered: bool = False,
        **static_spec: str,
    ) -> None:
        """Run `replace_days` on a multi-writer table, keeping existing rows selected by `spare`."""
        existing_df = self.read_days(table, days)
        if existing_df.inputFiles():
            for name, value in static_spec.items():
                existing_df = existing_df.where(F.col(name) == value)
            df = table.conform(df, self.now()).unionByName(spare(existing_df))
        self.replace_days(table, df, days, gathered=gathered, **static_spec)

    def drop_partitions(self, table: Table, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions without reading or rewriting the others."""
        partitions = list(partitions)
        if not partitions:
            return
        name = self.create(table)
        if self.spark.catalog.getTable(name).tableType == "EXTERNAL":
            # Truncate first: dropping external partitions leaves their files, so rows would reappear.
            for partition in partitions:
                self._empty(table, partition)
        self.spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_spec, partitions))}"
        )
        self._refresh(table)

    def register_view(self, name: str, df: DataFrame) -> None:
        """Register `df` as a temporary view that is refreshed after each write."""
        df.createOrReplaceTempView(quote_identifier(name))
        self._views.add(quote_identifier(name))

    def _folders(self, table: Table) -> list[str]:
        """List the table's partition directories, including any missing from the catalog."""
        pattern = "/".join(f"{column}=*" for column in table.partition_by)
        return (self.location / table.name).glob(pattern)

    def _claim_folder(self, must_exist: bool) -> None:
        marker = self.location / MARKER_FILE
        if not marker.exists():
            if self.location.has_content():
                raise ValueError(
                    f"{self.location} holds other data and is not a warehouse"
                )
            if must_exist:
                raise FileNotFoundError(f"There is no warehouse at {self.location}")
            marker.touch()

    def _claim_database(self) -> None:
        path = str(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_text(path)}"
        )
        registered_uri = self.spark.catalog.getDatabase(self.database).locationUri
        if path not in (registered_uri, unquote(registered_uri)):
            raise ValueError(
                f"Database {self.database} already belongs to {registered_uri}"
            )

    def _register(self, table: Table) -> None:
        name = self.name_of(table)
        table_dir = self.location / table.name
        has_existing_data = table_dir.has_content()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) USING parquet",
            "OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')",
        ]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        if has_existing_data:
            clauses.append(f"LOCATION {sql_text(str(table_dir))}")
        self.spark.sql(" ".join(clauses))
        if has_existing_data and table.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, gathered: bool = False
    ) -> None:
        name = self.create(table)
        df = table.conform(df, self.now())
        if table.partition_by and not gathered:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df.select(self.spark.table(name).columns).write.insertInto(
            name, overwrite=overwrite
        )
        self._refresh(table)

    def _empty(self, table: Table, partition: Partition) -> None:
        empty_df = create_report_df(self.spark, [], to_ddl(table.columns)).drop(
            *table.partition_by
        )
        target = f"{self.name_of(table)} {_partition_spec(partition)}"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}", nothing=empty_df
        )

    def _refresh(self, table: Table) -> None:
        for name in (self.name_of(table), *self._views):
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)


def _partition_spec(partition: Partition) -> str:
    assignments = ", ".join(
        f"{name} = {sql_text(value)}" for name, value in partition.items()
    )
    return f"PARTITION ({assignments})"
