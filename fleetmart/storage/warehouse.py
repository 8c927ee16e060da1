"""A directory of Parquet tables written with Spark's built-in save modes.

Each table alternates between two copies, and a full overwrite goes to the inactive one. A write is
committed by creating a small ``_table.json`` after the data. This file stores the schema, so empty
tables stay readable, and the copy with the latest revision is active. An interrupted overwrite
therefore leaves the table unchanged. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DateType, StructType

from fleetmart.operators.joins import union_by_name
from fleetmart.session import bounded_tasks, exceeds_one_task, new_shared_folder
from fleetmart.storage.files import Folder
from fleetmart.storage.gathering import shuffle_by_key, time_columns
from fleetmart.storage.packing import repartition_into_full_files

Days = Collection[dt.date | None]
TableProperties = Mapping[str, Any]
PartitionValue = int | dt.date | None

# Partition column holding hours since the Unix epoch, used for frequently updated tables.
UTC_HOUR = "utc_hour"

_MARKER_FOLDER = "_fleetmart"
_METADATA_FILE = "_table.json"
_APPLIED_FILE = "_applied"
_COPY_FOLDERS = ("copy_a", "copy_b")
_PATCH_FOLDERS = ("patch_a", "patch_b")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class MissingTableError(LookupError):
    """Raised when a table does not exist or its initial write was never committed."""


class UnmanagedFolderError(OSError):
    """Raised when writing to a non-empty root directory that is not marked as a warehouse."""


@dataclass(frozen=True)
class Table:
    """The name and partition layout of a stored table.

    ``partition_by`` lists the partition columns, of which at most one is a date or an hour.
    ``derived`` defines generated columns, which are stored but hidden on read by default.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(
        default_factory=dict, compare=False
    )

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"not a table name: {self.name!r}")

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add any derived columns that are missing from ``df``."""
        missing_cols = {
            name: build_col()
            for name, build_col in self.derived.items()
            if name not in df.columns
        }
        return df.withColumns(missing_cols) if missing_cols else df


@dataclass(frozen=True)
class _TableMetadata:
    folder: str
    schema: dict[str, Any]
    partition_by: Sequence[str] = ()
    derived: Sequence[str] = ()
    notes: TableProperties | None = None
    revision: int = 0
    attached_path: str | None = None
    # Set by a rewrite: the staging directory, the replaced partitions and the row limit per file.
    patch: str | None = None
    patched: Sequence[str] = ()
    max_file_rows: int | None = None

    @property
    def file(self) -> str:
        return f"{self.patch or self.folder}/{_METADATA_FILE}"

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Warehouse:
    """Reads and writes tables under a root path, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._files = Folder(spark, root or new_shared_folder(spark, "warehouse"))
        self.root = self._files.root

    def path(self, table: Table | str) -> str:
        """Return the table's base directory, which contains both copies."""
        return f"{self.root}/{_table_name(table)}"

    def data_path(self, table: Table | str) -> str:
        """Return the path of a committed table's active data files."""
        metadata = self._require(table)
        return metadata.attached_path or f"{self.root}/{metadata.folder}"

    def bookkeeping_path(self, name: str) -> str:
        """Return a directory for internal warehouse state, such as streaming checkpoints."""
        return self._writable(f"{_MARKER_FOLDER}/{name}")

    def exists(self, table: Table | str) -> bool:
        """Return whether the table has a committed revision."""
        return self._describe(table) is not None

    def is_attached(self, table: Table | str) -> bool:
        """Return whether a committed table is backed by external files; see ``attach``."""
        return self._require(table).attached_path is not None

    def tables(self, prefix: str = "") -> list[str]:
        """Return the sorted names of committed tables that start with ``prefix``."""
        names = filter(_TABLE_NAME_PATTERN.fullmatch, self._files.names())
        return [name for name in names if name.startswith(prefix) and self.exists(name)]

    def notes(self, table: Table | str) -> TableProperties:
        """Return the table properties, or an empty mapping if the table does not exist."""
        metadata = self._describe(table)
        return (metadata and metadata.notes) or {}

    def levels(self, table: Table | str) -> Sequence[str]:
        """Return the partition columns of a committed table, outermost first."""
        return self._require(table).partition_by

    def finished_at(self, table: Table | str) -> int:
        """Return the commit time of the last replace or rewrite, in epoch milliseconds."""
        return self._files.modified_at(self._require(table).file)

    def read(
        self,
        table: Table | str,
        periods: Iterable[PartitionValue] | None = None,
        show_derived: bool = False,
    ) -> DataFrame:
        """Read a committed table, optionally pruned to the given date or hour partitions."""
        metadata = self._require(table)
        if periods is not None:
            partition_col = _time_partition_column(
                metadata.partition_by, metadata.columns
            )
            df = self.read_partitions(table, partition_col, periods)
        elif self._awaits_patch(metadata):
            df = self._read_folders(
                metadata, metadata.partition_by[0], lambda value: True
            )
        else:
            path = self.data_path(table)
            df = (
                self.spark.read.schema(metadata.columns)
                .parquet(path)
                .to(metadata.columns)
            )
        return df if show_derived else df.drop(*metadata.derived)

    def read_partitions(
        self,
        table: Table | str,
        partition_col: str | None,
        values: Iterable[PartitionValue],
    ) -> DataFrame:
        """Read the given partitions, including derived columns, without listing other files."""
        metadata = self._require(table)
        if partition_col not in metadata.partition_by:
            raise ValueError(
                f"{_table_name(table)} is not stored by {partition_col or 'day'}"
            )
        selected_values = set(map(_format_partition_value, values))
        return self._read_folders(
            metadata, partition_col, lambda value: value in selected_values
        )

    def row_counts(self, tables: Iterable[Table | str]) -> DataFrame:
        """Return the ``table_name`` and stored ``row_cnt`` of each given table."""
        counts = [
            self.read(table)
            .agg(lit(_table_name(table)), count("*"))
            .toDF("table_name", "row_cnt")
            for table in tables
        ]
        return union_by_name(
            counts or [empty_dataframe(self.spark, "table_name string, row_cnt bigint")]
        )

    def register_views(self) -> None:
        """Register every committed table as a temporary view with the same name."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def attach(self, table: Table | str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table, unless the table already exists.

        The files are never modified. The first partition write copies the data into the warehouse.
        """
        if not self.exists(table):
            absolute_uri = Folder(self.spark, path).uri()
            self._claim_root()
            self._finish(
                _TableMetadata(
                    _table_name(table),
                    _serialize_schema(schema),
                    attached_path=absolute_uri,
                )
            )

    def copy_in(self, table: Table) -> None:
        """Convert an external table to a managed one with its declared layout; otherwise no-op."""
        if self.is_attached(table):
            self.replace(table, self.read(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        clustered: bool = False,
        notes: TableProperties | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``, which may read from the same table.

        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by time partition.
        """
        current = self._describe(table)
        folder = _inactive_folder(table.name, _COPY_FOLDERS, current and current.folder)
        df = _apply_layout(table, df, clustered)
        _write_parquet(df, self._writable(folder), table.partition_by)
        layout = _serialize_schema(df.schema), table.partition_by, list(table.derived)
        self._finish(
            _TableMetadata(
                folder, *layout, notes, current.revision + 1 if current else 0
            )
        )

    def publish(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df, clustered=clustered)
        return self.read(table)

    def export(self, name: str, df: DataFrame, max_file_rows: int) -> str:
        """Overwrite the named export with plain Parquet files and return its path."""
        path = self._writable(f"exports/{_table_name(name)}")
        _overwrite_writer(df, ()).option("maxRecordsPerFile", max_file_rows).parquet(
            path
        )
        return path

    def create_if_absent(self, table: Table, load: Callable[[], DataFrame]) -> bool:
        """Create the table from ``load()`` if it does not exist. Return whether it was created."""
        if self.exists(table):
            return False
        self.replace(table, load())
        return True

    def replace_partitions(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite).

        This is not atomic, so use ``rewrite`` unless the data can be recomputed after a failure.
        See ``replace`` for ``clustered``.
        """
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        if not self.create_if_absent(table, lambda: df):
            output_df = _apply_layout(table, df, clustered)
            _write_parquet(
                output_df, self._current_copy(table), table.partition_by, "dynamic"
            )

    def replace_partition(
        self, table: Table, value: PartitionValue, df: DataFrame
    ) -> None:
        """Overwrite one top-level partition with ``df``, even if ``df`` is empty."""
        partition_col, *subpartition_cols = table.partition_by
        self.create_if_absent(table, lambda: df.limit(0))
        path = f"{self._current_copy(table)}/{partition_col}={_format_partition_value(value)}"
        _write_parquet(
            _apply_layout(table, df).drop(partition_col), path, subpartition_cols
        )

    def rewrite(
        self,
        table: Table,
        partitions: Collection[PartitionValue],
        df: DataFrame,
        notes: TableProperties | None = None,
        max_file_rows: int | None = None,
        clustered: bool = False,
    ) -> None:
        """Atomically overwrite the given partitions of a table with a single partition column.

        ``df`` may read from those same partitions. It is first written to a staging directory,
        which serves reads until the data is copied into place. With ``max_file_rows``, partitions
        are compacted into as few files as that limit allows. See ``replace`` for ``clustered``.
        """
        current = self._require(table)
        if len(current.partition_by) != 1:
            raise ValueError(f"{table.name} does not have exactly one level of folders")
        self.finish_rewrite(table)
        if not partitions:
            return
        new_metadata = replace(
            current,
            notes=notes or current.notes,
            revision=current.revision + 1,
            patch=_inactive_folder(table.name, _PATCH_FOLDERS, current.patch),
            patched=list(map(_format_partition_value, partitions)),
            max_file_rows=max_file_rows,
        )
        df = _apply_layout(table, df, clustered)
        _write_parquet(df, self._writable(new_metadata.patch), current.partition_by)
        self._finish(new_metadata)
        self.finish_rewrite(table)
        for staged_path, _ in self._partitions(
            [new_metadata.patch], current.partition_by[0]
        ):
            self._files.remove(staged_path)

    def finish_rewrite(self, table: Table | str) -> None:
        """Copy the data staged by the last ``rewrite`` into place, unless already applied."""
        metadata = self._require(table)
        if not self._awaits_patch(metadata):
            return
        (partition_col,) = metadata.partition_by
        target_path = self._writable(metadata.folder)
        max_rows = metadata.max_file_rows
        staged_df = self.spark.read.schema(metadata.columns).parquet(
            f"{self.root}/{metadata.patch}"
        )
        output_df = (
            repartition_into_full_files(staged_df, partition_col, max_rows)
            if max_rows
            else staged_df
        )
        _write_parquet(
            output_df,
            target_path,
            [partition_col],
            "dynamic",
            maxRecordsPerFile=max_rows or 0,
        )

        existing_partitions, staged_partitions = (
            {value for _, value in self._partitions([folder], partition_col)}
            for folder in (metadata.folder, metadata.patch)
        )
        for stale_partition in (
            existing_partitions.intersection(metadata.patched) - staged_partitions
        ):
            _write_parquet(
                staged_df.limit(0).drop(partition_col),
                f"{target_path}/{partition_col}={stale_partition}",
                (),
            )
        self._files.create_text(f"{metadata.patch}/{_APPLIED_FILE}", "")

    def _awaits_patch(self, metadata: _TableMetadata) -> bool:
        patch = metadata.patch
        return patch is not None and not self._files.exists(f"{patch}/{_APPLIED_FILE}")

    def _read_folders(
        self,
        metadata: _TableMetadata,
        partition_col: str,
        partition_filter: Callable[[str], bool],
    ) -> DataFrame:
        def read(base_path: str, excluded: Collection[str] = ()) -> DataFrame:
            parents = [base_path]
            for parent_col in metadata.partition_by[
                : metadata.partition_by.index(partition_col)
            ]:
                parents = [path for path, _ in self._partitions(parents, parent_col)]
            paths = [
                f"{self.root}/{path}"
                for path, value in self._partitions(parents, partition_col)
                if partition_filter(value) and value not in excluded
            ]
            if not paths:
                return empty_dataframe(self.spark, metadata.columns)
            reader = self.spark.read.option("basePath", f"{self.root}/{base_path}")
            return reader.schema(metadata.columns).parquet(*paths).to(metadata.columns)

        if self._awaits_patch(metadata):
            return read(metadata.folder, set(metadata.patched)).union(
                read(metadata.patch)
            )
        return read(metadata.folder)

    def _current_copy(self, table: Table) -> str:
        """Ensure the table is managed and up to date, and return its path for partition writes."""
        self.copy_in(table)
        self.finish_rewrite(table)
        return self._writable(self._require(table).folder)

    def _writable(self, folder: str) -> str:
        self._claim_root()
        return f"{self.root}/{folder}"

    def _claim_root(self) -> None:
        """Mark a new or empty root as a warehouse, so unmanaged files are never overwritten."""
        if self._files.is_empty():
            self._files.make_folder(_MARKER_FOLDER)
        elif not self._files.exists(_MARKER_FOLDER):
            raise UnmanagedFolderError(f"{self.root} is neither empty nor a warehouse")

    def _partitions(
        self, parents: Iterable[str], partition_col: str
    ) -> list[tuple[str, str]]:
        """List the path and value of each ``partition_col=value`` directory under ``parents``."""
        return [
            (f"{parent}/{name}", name.removeprefix(f"{partition_col}="))
            for parent in parents
            for name in self._files.names(parent)
            if name.startswith(f"{partition_col}=")
        ]

    def _finish(self, metadata: _TableMetadata) -> None:
        self._files.create_text(metadata.file, json.dumps(asdict(metadata)))

    def _describe(self, table: Table | str) -> _TableMetadata | None:
        name = _table_name(table)
        folders = (
            name,
            *(f"{name}/{subfolder}" for subfolder in (*_COPY_FOLDERS, *_PATCH_FOLDERS)),
        )
        files = filter(
            self._files.exists, (f"{folder}/{_METADATA_FILE}" for folder in folders)
        )
        commits = [
            _TableMetadata(**json.loads(self._files.read_text(file))) for file in files
        ]
        return max(commits, key=lambda metadata: metadata.revision, default=None)

    def _require(self, table: Table | str) -> _TableMetadata:
        metadata = self._describe(table)
        if metadata is None:
            raise MissingTableError(
                f"no finished table {_table_name(table)} in {self.root}"
            )
        return metadata


def collect_periods(df: DataFrame, period: Column | str) -> set[PartitionValue]:
    """Collect the distinct dates or hours in ``df``. Low cardinality makes this safe to collect."""
    return {row[0] for row in df.select(period).distinct().collect()}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else Table(table).name


def _inactive_folder(name: str, subfolders: Sequence[str], active: str | None) -> str:
    return next(
        folder
        for folder in (f"{name}/{subfolder}" for subfolder in subfolders)
        if folder != active
    )


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()


def _apply_layout(table: Table, df: DataFrame, clustered: bool = False) -> DataFrame:
    """Add derived columns and cluster rows by date or hour to produce few, evenly sized files.

    Unlike repartitioning by date, rebalancing splits a skewed partition across many tasks.
    """
    df = table.with_derived(df)
    partition_col = _time_partition_column(table.partition_by, df.schema)
    return (
        shuffle_by_key(df, [partition_col]) if partition_col and not clustered else df
    )


def _write_parquet(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "static",
    **options: int,
) -> None:
    spark = df.sparkSession
    codec = spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in time_columns(df.schema)
    }
    writer = _overwrite_writer(df, partition_cols, mode).options(
        compression=codec, **encoding_options, **options
    )
    with bounded_tasks(spark) if exceeds_one_task(df) else nullcontext():
        writer.parquet(path)


def _overwrite_writer(
    df: DataFrame, partition_cols: Sequence[str], mode: str = "static"
) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
    )


def _time_partition_column(
    partition_cols: Sequence[str], schema: StructType
) -> str | None:
    candidates = (
        name
        for name in partition_cols
        if name == UTC_HOUR or schema[name].dataType == DateType()
    )
    return next(candidates, None)


def _format_partition_value(value: PartitionValue) -> str:
    return _NULL_PARTITION if value is None else str(value)
