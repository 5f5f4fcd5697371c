"""Data lake tables stored as Parquet or CSV files, usually partitioned by date.

A *staging* table stores every column as a string, with nulls as empty strings, so source type changes cannot break it.
An append-only table is a plain directory. The first overwrite makes it versioned (see ``versions``), after which every
write, including appends, is atomic.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    sha1,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from wardlake.functions.names import quoted
from wardlake.operators.rows import LOSSLESS_JSON_OPTIONS, union_all
from wardlake.sinks.versions import (
    HOME,
    WRITE,
    WRITES,
    ConcurrentWriteError,
    VersionHistory,
    Partitions,
    list_partitions,
)
from wardlake.storage import Folder

YEAR, MONTH, DAY = DAY_FOLDERS = ("ano_particao", "mes_particao", "data_particao")
# In a fan-out write to multiple tables, the first partition column names each row's target table.
ROUTE = "target_table"
LONGEST_ROUTE = 200
ROUTE_HASH_DIGITS = 16
ROUTED_PARTITION_COLUMNS = (ROUTE, *DAY_FOLDERS)
# Routed tables hold JSON, which is small on disk but slow to parse. Small row groups let tasks split a large file.
ENVELOPES_PER_ROW_GROUP = 100_000

# CSV options that round-trip any string exactly.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WriteMode(Enum):
    """Write behavior when the table already contains data. Every mode creates the table if it does not exist."""

    APPEND = "append"
    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace_partitions"
    SKIP = "skip"
    FAIL = "fail"


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table with ``WriteMode.FAIL``."""


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, converting nulls to empty strings and nested values to JSON."""
    options = ", ".join(
        f'"{name}", "{value}"' for name, value in LOSSLESS_JSON_OPTIONS.items()
    )

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        value = (
            f"to_json({name}, map({options}))"
            if is_nested
            else f"cast({name} as string)"
        )
        return f"coalesce({value}, '') as {name}"

    return df.selectExpr(*map(build_cast_expr, df.schema))


def with_date_partitions(df: DataFrame, day: Column) -> DataFrame:
    """Add year, month and day partition columns derived from a date or local timestamp column."""
    iso_date = day.cast("date").cast("string")
    return df.withColumns(
        {
            YEAR: substring(iso_date, 1, 4),
            MONTH: substring(iso_date, 6, 2),
            DAY: iso_date,
        }
    )


def with_route_partition(df: DataFrame, table_name: Column | str) -> DataFrame:
    """Add the routing partition column from a table name column, sanitized to be valid on any storage backend.

    Names changed by sanitization are suffixed with a hash of the original to avoid collisions.
    """
    name = col(table_name) if isinstance(table_name, str) else table_name
    sanitized_name = substring(regexp_replace(name, r"\W", "_"), 1, LONGEST_ROUTE)
    suffixed_name = concat(
        sanitized_name, lit("-"), substring(sha1(name), 1, ROUTE_HASH_DIGITS)
    )
    return df.withColumn(
        ROUTE, when(sanitized_name == name, name).otherwise(suffixed_name)
    )


def month_folder(iso_date: Column) -> Column:
    return concat(
        lit(f"{YEAR}="),
        substring(iso_date, 1, 4),
        lit(f"/{MONTH}="),
        substring(iso_date, 6, 2),
    )


def day_folder(iso_date: Column) -> Column:
    return concat(month_folder(iso_date), lit(f"/{DAY}="), iso_date)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(
            lit(None).cast(field.dataType).alias(field.name)
            for field in schema.toNullable()
        )
    )


def build_schema_metadata(schema: StructType) -> dict[str, object]:
    """Build version metadata that records the schema, so reads skip inference and work even without data files."""
    return {"schema": schema.toNullable().jsonValue()}


def _isolated_write_options() -> dict[str, int]:
    """Return options that give a write its own temporary directory.

    Writes share one by default, so a commit would also publish files left behind by a killed write.
    """
    return {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}


@dataclass(frozen=True)
class Table:
    """A path-based table partitioned by the columns in ``folders``. Uses Parquet unless ``csv_separator`` is set."""

    spark: SparkSession
    path: str
    folders: tuple[str, ...] = DAY_FOLDERS
    csv_separator: str | None = None
    max_file_rows: int | None = None

    @property
    def _format(self) -> dict[str, object]:
        if self.csv_separator:
            return {"format": "csv", "sep": self.csv_separator, **LOSSLESS_CSV_OPTIONS}
        row_group_options = (
            {"parquet.block.row.count.limit": ENVELOPES_PER_ROW_GROUP}
            if ROUTE in self.folders
            else {}
        )
        return {
            "format": "parquet",
            "datetimeRebaseMode": "CORRECTED",
            **row_group_options,
        }

    @property
    def history(self) -> VersionHistory:
        return VersionHistory(Folder(self.path))

    def partitions(self) -> Partitions:
        """Return the current write directories of each partition."""
        version = self.history.newest()
        return (
            version.partitions
            if version
            else {partition: [HOME] for partition in list_partitions(Folder(self.path))}
        )

    def exists(self) -> bool:
        version = self.history.newest()
        return bool(version.partitions if version else Folder(self.path).names())

    def write(
        self,
        df: DataFrame,
        mode: WriteMode,
        rebalance: bool = True,
        text: bool = False,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Write a DataFrame that includes the partition columns, casting all columns to string if ``text`` is set.

        Empty input leaves an existing table unchanged in every mode. Rebalancing produces well-sized files and splits
        partitions that are too large for one task. It can be disabled when writing to only a few partitions.
        Overwrites of different partitions may run concurrently. Except for appends to an unversioned table, writes go
        through a ``draft``, so a failure leaves the table unchanged.
        """
        if mode is WriteMode.FAIL and self.exists():
            raise TableExistsError(f"{self.path} already exists")
        if mode is WriteMode.SKIP and self.exists():
            return
        if rebalance:
            df = df.hint("rebalance", *self.folders)
        df = cast_columns_to_string(df) if text else df
        target = (
            self
            if mode is WriteMode.APPEND and not (notes or self.history.numbers())
            else self.draft()
        )
        file_size_options = (
            {"maxRecordsPerFile": self.max_file_rows} if self.max_file_rows else {}
        )
        options = _isolated_write_options() | self._format | file_size_options
        df.write.save(
            target.path, mode="append", partitionBy=list(self.folders), **options
        )
        if target is self:
            return
        written_partitions = list(target.partitions())
        # Spark writes a file for an unpartitioned table even if the DataFrame is empty.
        if written_partitions and (
            self.folders or not self.exists() or not target.read(df.schema).isEmpty()
        ):
            self.publish(
                target,
                {
                    WriteMode.REPLACE: [""],
                    WriteMode.REPLACE_PARTITIONS: written_partitions,
                }.get(mode, []),
                notes,
            )

    def draft(self) -> Table:
        """Return a new, empty table with the same settings, invisible to this table's readers until published."""
        return replace(self, path=f"{self.path}/{WRITES}/{WRITE}={uuid.uuid4().hex}")

    def _with_draft(self, retained: Partitions, draft: Table) -> Partitions:
        write_dir = draft.path.removeprefix(f"{self.path}/")
        updated = {
            partition: [*retained.get(partition, ()), write_dir]
            for partition in draft.partitions()
        }
        return {
            partition: write_dirs
            for partition, write_dirs in sorted({**retained, **updated}.items())
            if write_dirs
        }

    def publish(
        self,
        draft: Table,
        parts: Iterable[str] = ("",),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically drop the partitions at or under the paths in ``parts`` (all by default) and add the draft's rows.

        No files are deleted. Dropped data stays in storage for running queries and restores until retention expires it.
        """
        dropped_prefixes = tuple(posixpath.join(partition, "") for partition in parts)

        def update_partitions(current: Partitions) -> Partitions:
            return self._with_draft(
                {
                    partition: current[partition]
                    for partition in current
                    if not f"{partition}/".startswith(dropped_prefixes)
                },
                draft,
            )

        self.history.commit(update_partitions, notes or {})

    def swap(
        self, draft: Table, rewritten: Partitions, relied_on: Partitions | None = None
    ) -> None:
        """Atomically replace the write directories in ``rewritten`` with a draft. They must all still be in the table.

        Partitions in ``relied_on``, such as those checked for the absence of certain rows, must be unchanged. Even a
        concurrent append to them is a conflict.
        """

        def update_partitions(current: Partitions) -> Partitions:
            if any(
                current.get(partition, []) != write_dirs
                for partition, write_dirs in (relied_on or {}).items()
            ):
                raise ConcurrentWriteError(
                    f"Part of {self.path} changed after it was looked at"
                )
            if not all(
                set(write_dirs) <= set(current.get(partition, ()))
                for partition, write_dirs in rewritten.items()
            ):
                raise ConcurrentWriteError(
                    f"Part of {self.path} was replaced while it was being rewritten"
                )
            retained = {
                partition: [
                    write_dir
                    for write_dir in current[partition]
                    if write_dir not in rewritten[partition]
                ]
                for partition in rewritten
            }
            return self._with_draft({**current, **retained}, draft)

        self.history.commit(update_partitions, {})

    def stage(
        self, df: DataFrame, day: Column, mode: WriteMode, rebalance: bool = True
    ) -> None:
        """Write a DataFrame with all columns cast to string, partitioned by ``day``."""
        self.write(with_date_partitions(df, day), mode, rebalance, text=True)

    def _load(
        self,
        paths: Sequence[str],
        base_path: str,
        schema: StructType | None,
        **options: object,
    ) -> DataFrame:
        options |= self._format | {"basePath": base_path, "mergeSchema": True}
        return self.spark.read.load(list(paths), schema=schema, **options)

    def scans(
        self,
        partitions: Partitions,
        schema: StructType | None = None,
        **options: object,
    ) -> list[DataFrame]:
        """Read the given partitions without listing others: one scan for the root and one for all write directories."""
        root = Folder(self.path)
        root_paths = []
        write_paths = []
        for partition, write_dirs in partitions.items():
            for write_dir in write_dirs:
                (root_paths if write_dir == HOME else write_paths).append(
                    root.location(f"{write_dir}/{partition}")
                )
        paths_by_base = {self.path: root_paths, root.location(WRITES): write_paths}
        return [
            self._load(paths, base_path, schema, **options).drop(WRITE)
            for base_path, paths in paths_by_base.items()
            if paths
        ]

    def _plain_day(self, day_path: str) -> Partitions:
        """Find a day's partition in an unversioned table, if it exists. Routed tables can have one per target table."""
        root = Folder(self.path)
        candidates = (
            [f"{table}/{day_path}" for table in root.names()]
            if ROUTE in self.folders
            else [day_path]
        )
        return {partition: [HOME] for partition in candidates if root.names(partition)}

    def read(
        self,
        schema: StructType | None = None,
        day: date | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally at an earlier ``version`` or for a single ``day`` without listing other days.

        With a schema, a missing table or day returns an empty DataFrame. Without one, the schema comes from the version
        metadata, falling back to the merged schema of all files.
        """
        snapshot = (
            self.history.newest() if version is None else self.history.version(version)
        )
        day_path = f"{YEAR}={day:%Y}/{MONTH}={day:%m}/{DAY}={day}" if day else ""
        if snapshot:
            if schema is None and "schema" in snapshot.notes:
                schema = StructType.fromJson(snapshot.notes["schema"])
            scans = self.scans(
                {
                    partition: write_dirs
                    for partition, write_dirs in snapshot.partitions.items()
                    if partition.endswith(day_path)
                },
                schema,
            )
        elif day:
            scans = self.scans(self._plain_day(day_path), schema)
        else:
            scans = (
                [self._load([self.path], self.path, schema)]
                if Folder(self.path).names()
                else []
            )
        if schema is None and not scans:
            raise FileNotFoundError(
                f"{self.path} has no rows{f' for {day}' if day else ''}"
            )
        if schema is None:
            return union_all(scans)
        scans = scans or [create_empty_df(self.spark, schema)]
        return union_all(scan.select(*map(quoted, schema.names)) for scan in scans)

    def read_text(self, columns: Sequence[str], day: date | None = None) -> DataFrame:
        """Read a staging table. For CSV, list the stored columns in file order; Spark prunes the unused ones."""
        df = self.read(
            StructType([StructField(name, StringType()) for name in columns]), day
        )
        return df.fillna("") if self.csv_separator else df
