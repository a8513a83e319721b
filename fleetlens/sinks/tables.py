"""Warehouse tables: plain partitioned directories, maintained with Spark's append and overwrite modes.

Each table has a single writer at a time. Changes can be retried but are not atomic: a reader may see a
partially completed partition swap. New data is staged first, and the next writer completes any
interrupted swap, so a failure never loses existing rows.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators import merge
from fleetlens.operators.columns import create_empty_df, quoted
from fleetlens.session import run_concurrently
from fleetlens.sinks import thinning
from fleetlens.sources.delimited import CSV_DIALECT
from fleetlens.storage import (
    Folder,
    run_with_metrics,
    scratch_tables,
    no_string_stats_options,
)

# Spark's partition name for null values. An unpartitioned table is treated as a single partition with this name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark ignores files and directories with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

# Files below this size are compacted whenever their partition is rewritten.
_LARGE_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table's name, key columns and storage layout.

    ``partition_by`` names a low-cardinality column, such as a date. If it is not part of the data,
    ``derive`` computes it on write, and it is dropped on read. ``rebalanced`` can be disabled for a narrow table that
    is written one partition at a time.
    """

    name: str
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    derive: Callable[[], Column] | None = None
    file_format: str = "parquet"
    rebalanced: bool = True

    def __post_init__(self) -> None:
        if any(
            not part or part.startswith(_HIDDEN_PREFIXES)
            for part in self.name.split("/")
        ):
            raise ValueError(
                f"{self.name!r} does not name a folder inside the warehouse"
            )

    @property
    def layout(self) -> dict[str, Any]:
        """The partitioning and file format that all readers and writers of the table must agree on."""
        return {
            "partition_by": self.partition_by,
            "derived": self.derive is not None,
            "file_format": self.file_format,
        }


@dataclass(frozen=True)
class StagedFiles:
    """A staging directory with the table's layout, holding files to be moved into the listed partitions."""

    path: str
    partitions: Collection[str]


class Table:
    """A table at ``<root>/<name>``, with its schema, metadata and staged data under ``<root>/_state/<name>``.

    Partitions are identified by their values as strings.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._folder = Folder(spark, self.path)
        self._state = Folder(spark, f"{root}/_state/{spec.name}")
        self._staged_path = f"{root}/_state/{spec.name}/staged"
        self._carried_path = f"{root}/_state/{spec.name}/carried"
        self._incoming_path = f"{root}/_state/{spec.name}/incoming"
        self._options = (
            {**CSV_DIALECT, "header": "true"} if spec.file_format == "csv" else {}
        )

    def finish_swap(self) -> None:
        """Complete an interrupted partition or full-table swap. Only the table's writer may call this."""
        if pending_partitions := self.note("swapping"):
            self._swap(pending_partitions)
        if staged_schema := self.note("replacing"):
            self._swap_whole(StructType.fromJson(staged_schema))

    def note(self, name: str) -> Any:
        """Return a small JSON metadata value stored with the table, or None if it was never set."""
        return json.loads(self._state.read_text(f"{name}.json") or "null")

    def set_note(self, name: str, value: Any) -> None:
        if (text := json.dumps(value)) != (
            self._state.read_text(f"{name}.json") or "null"
        ):
            self._state.write_text(f"{name}.json", text)

    def mark_changed(self, days: Collection[str] | None) -> None:
        """Mark days (None for all) as dirty before writing, so downstream counts cannot miss them after a failure."""
        dirty_days = self.note("changed_days")
        if dirty_days is not None:
            self.set_note(
                "changed_days", None if days is None else sorted({*dirty_days, *days})
            )

    def identity(self) -> str | None:
        """Return an ID stored alongside the data, which changes when the directory is deleted or fully replaced."""
        if self.exists() and self._folder.read_text("_identity") is None:
            self._folder.write_text("_identity", secrets.token_hex())
        return self._folder.read_text("_identity")

    def size(self) -> int:
        return self._folder.size()

    def file_sizes(self, partition: str) -> list[int]:
        return Folder(self.spark, self._partition_path(partition)).file_sizes()

    def exists(self) -> bool:
        return self.note("schema") is not None

    def has_files(self) -> bool:
        return any(
            not name.startswith(_HIDDEN_PREFIXES) for name in self._folder.names()
        )

    def stored_partitions(self) -> set[str]:
        return self._partitions_in(self._folder)

    def partition(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        value = (
            self.spec.derive()
            if self.spec.derive
            else F.expr(self.spec.partition_by or "NULL")
        )
        return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values. The result size is bounded by the date range, not the row count."""
        return {
            value for (value,) in rows.select(self.partition()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Rows appended after this call are not visible.

        Partitions are loaded by path, so Spark excludes the others from file listing and size estimates.
        """
        schema, paths = self._schema(), [self.path]
        if partitions is not None:
            paths = [
                self._partition_path(p)
                for p in sorted(self.stored_partitions().intersection(partitions))
            ]
        if paths:
            df = self.spark.read.load(
                paths,
                self.spec.file_format,
                schema,
                basePath=self.path,
                **self._options,
            )
        else:
            df = create_empty_df(self.spark, schema)
        if self.spec.derive:
            return df.drop(self.spec.partition_by)
        # Restore the column order, since Spark puts the partition column last.
        return (
            df.selectExpr(*map(quoted, schema.names))
            if self.spec.partition_by in schema.names[:-1]
            else df
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` would be written to."""
        return self.read(self.partitions_of(rows) if self.has_files() else [])

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table if it does not exist."""
        if not self.exists():
            self._declare(self._laid_out(create_empty_df(self.spark, schema)).schema)
        self._folder.create()

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing by deriving the partition column and rebalancing, as the spec requires."""
        return self._rebalanced(self._laid_out(rows))

    def stage(self, rows: DataFrame, as_files: bool = False) -> None:
        """Write rows to a staging directory that survives failures and is valid until the table's next change.

        ``as_files`` writes :meth:`arranged` rows in the table's final layout, so the files only need to be moved in.
        """
        if as_files:
            self._declare(rows.schema)
            self._file_writer(rows, "overwrite").save(self._incoming_path)
        else:
            rows.write.options(**no_string_stats_options(rows)).parquet(
                self._staged_path, mode="overwrite"
            )

    def staged(self, as_files: bool = False) -> DataFrame:
        if as_files:
            df = self.spark.read.load(
                self._incoming_path,
                self.spec.file_format,
                self._schema(),
                **self._options,
            )
        else:
            df = self.spark.read.schema(self._schema()).parquet(self._staged_path)
        return df.drop(self.spec.partition_by) if self.spec.derive else df

    def staged_files(self) -> StagedFiles:
        return StagedFiles(
            self._incoming_path,
            self._partitions_in(Folder(self.spark, self._incoming_path)),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema. If computing ``rows`` fails, the existing data is preserved."""
        output_df = self._laid_out(rows)
        if not self.has_files():
            self._overwrite(output_df)
            return
        self._check_ownership()
        self.stage(output_df)
        self.set_note("replacing", output_df.schema.jsonValue())
        self._swap_whole(output_df.schema)

    def append(self, rows: DataFrame | StagedFiles) -> None:
        """Append rows, creating the table if needed. New columns are null in existing rows.

        :meth:`staged_files` are moved in without being read. Retrying after a failure moves the remaining files.
        """
        if isinstance(rows, StagedFiles):
            self._move_in(rows)
            return
        output_df = self._laid_out(rows)
        self._declare(output_df.schema)
        self._writer(output_df, "append").save(self.path)

    def unseen(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table yet. Assumes a key always maps to the same partition.

        Pass the rows' ``partitions``, if known, to avoid an extra scan.
        """
        if not self.has_files():
            return rows
        existing_df = (
            self.read_around(rows) if partitions is None else self.read(partitions)
        )
        return merge.filter_new_rows(rows, existing_df, self.spec.keys)

    def append_unseen(self, rows: DataFrame) -> None:
        """Idempotently append the :meth:`unseen` rows. The input must already be deduplicated."""
        self.append(self.unseen(rows))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which must all belong to them and may be read from this table.

        Partitions that receive no rows are emptied. The next writer sees either both the rows and the metadata in
        ``notes``, or neither.
        """
        output_df = self._laid_out(rows)
        self._declare(output_df.schema)
        if not notes and self.stored_partitions().isdisjoint(partitions):
            self._writer(output_df, "append").save(self.path)
            return
        self.stage(output_df)
        self._start_swap(partitions, notes)

    def apply_changes(
        self,
        changes_df: DataFrame,
        partitions: Collection[str],
        details_df: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Run :func:`merge.apply_changes` on the partitions and overwrite them as in :meth:`replace_partitions`.

        Only incoming rows and rows from small files are shuffled and staged. Large files are copied once, excluding
        the deleted rows, and moved into place.
        """
        existing_df = self.read(partitions)
        keys = self.spec.keys
        if not any(
            size >= _LARGE_FILE_BYTES
            for partition in partitions
            for size in self.file_sizes(partition)
        ):
            self.replace_partitions(
                merge.apply_changes(existing_df, changes_df, keys, details_df),
                partitions,
                notes,
            )
            return
        is_large = F.col("_metadata.file_size") >= _LARGE_FILE_BYTES
        merged_df = self._laid_out(
            merge.apply_changes(
                existing_df.filter(~is_large), changes_df, keys, details_df
            )
        )
        self._declare(merged_df.schema)
        run_concurrently(
            self.spark,
            partial(self.stage, merged_df),
            partial(self._carry, existing_df.filter(is_large), changes_df),
        )
        self._start_swap(partitions, notes, carries=True)

    def revise(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        get_partitions: Callable[[DataFrame], Collection[str]] | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        The affected partitions are ``get_partitions(updates_df)``, or by default those of ``updates_df``. If the
        table is empty, ``updates_df`` is appended as is.
        """
        if not self.has_files():
            self.append(updates_df)
            return
        with scratch_tables(self.spark) as materialize:
            updates_df = materialize(updates_df)
            if affected_partitions := (get_partitions or self.partitions_of)(
                updates_df
            ):
                self.replace_partitions(
                    merge_fn(self.read(affected_partitions), updates_df),
                    affected_partitions,
                )

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch with one row per key. Assumes a key always maps to the same partition."""
        self.revise(
            batch_df,
            lambda existing_df, new_df: merge.upsert(
                existing_df, new_df, self.spec.keys
            ).drop("action"),
        )

    def replace_groups(self, updates_df: DataFrame, group_keys: Sequence[str]) -> None:
        """Replace the existing rows of each group in ``updates_df``. Assumes a group never spans partitions."""

        def merge_groups(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(
                new_df.select(*group_keys).distinct(), list(group_keys), "left_anti"
            ).unionByName(new_df)

        self.revise(updates_df, merge_groups)

    def replace_where(self, updates_df: DataFrame, condition: Column) -> None:
        """Replace the rows matching ``condition`` with ``updates_df``."""
        self.revise(
            updates_df,
            lambda existing_df, new_df: merge.replace_where(
                existing_df, new_df, condition
            ),
            lambda new_df: self.partitions_of(
                self.read().filter(condition).unionByName(new_df)
            ),
        )

    def _carry(self, existing_df: DataFrame, changes_df: DataFrame) -> None:
        def stage_unchanged(rows: DataFrame) -> None:
            output_df = self._laid_out(rows).selectExpr(
                *map(quoted, self._schema().names)
            )
            self._writer(output_df, "overwrite").save(self._carried_path)

        uri = Folder(self.spark, self._carried_path).uri
        if (
            self.spec.partition_by
            and self.spec.file_format == "parquet"
            and thinning.can_copy(existing_df, uri)
        ):
            # Clear stale copies from a failed job so they are not moved in with the new ones.
            stage_unchanged(existing_df.limit(0))
            thinning.copy_excluding_keys(
                existing_df, changes_df.filter("sign < 0").select(*self.spec.keys), uri
            )
        else:
            stage_unchanged(
                merge.get_unchanged_rows(existing_df, changes_df, self.spec.keys)
            )

    def _start_swap(
        self,
        partitions: Collection[str],
        notes: Mapping[str, Any] | None,
        carries: bool = False,
    ) -> None:
        self.set_note("carried", "staged" if carries else None)
        self.set_note("after_swap", notes)
        self.set_note("swapping", sorted(partitions))
        self._swap(partitions)

    def _swap(self, partitions: Collection[str]) -> None:
        copy_status = self.note("carried")
        # Once the move has started, another overwrite would delete the only copy of the moved files.
        if copy_status != "moving":
            self._overwrite_partitions(partitions)
        if copy_status:
            self.set_note("carried", "moving")
            self._move_in(StagedFiles(self._carried_path, partitions))
        for name, value in (self.note("after_swap") or {}).items():
            self.set_note(name, value)
        self.set_note("swapping", None)

    def _move_in(self, files: StagedFiles) -> None:
        for path in map(self._partition_path, files.partitions):
            source = Folder(self.spark, files.path + path.removeprefix(self.path))
            source.move_files(Folder(self.spark, path))

    def _overwrite_partitions(self, partitions: Collection[str]) -> None:
        staged_df = self.spark.read.schema(self._schema()).parquet(self._staged_path)

        def overwrite(rows: DataFrame) -> None:
            self._writer(rows, "overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).save(self.path)

        _, metrics = run_with_metrics(
            staged_df, overwrite, filled=F.collect_set(self.partition())
        )
        if partition_col := self.spec.partition_by:
            # Dynamic partition overwrite skips partitions with no incoming rows, so empty them explicitly.
            for partition in (
                self.stored_partitions()
                .intersection(partitions)
                .difference(metrics.get("filled", ()))
            ):
                empty_writer = (
                    staged_df.drop(partition_col)
                    .limit(0)
                    .write.options(**self._options)
                )
                empty_writer.save(
                    self._partition_path(partition), self.spec.file_format, "overwrite"
                )

    def _swap_whole(self, schema: StructType) -> None:
        self._overwrite(self.spark.read.schema(schema).parquet(self._staged_path))
        self.set_note("replacing", None)

    def _overwrite(self, df: DataFrame) -> None:
        self._declare(df.schema, keep_columns=False)
        self._writer(df, "overwrite").save(self.path)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return self._file_writer(self._rebalanced(df), mode)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance, if enabled, to avoid small files and split skewed partitions across tasks."""
        partition_col = self.spec.partition_by
        return (
            df.hint("rebalance", partition_col)
            if partition_col and self.spec.rebalanced
            else df
        )

    def _file_writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        options = {
            **self._options,
            **no_string_stats_options(df),
            "partitionOverwriteMode": "static",
            # With the default attempt ID, this write would also commit task files left by a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        return (
            df.write.format(self.spec.file_format)
            .mode(mode)
            .options(**options)
            .partitionBy(*partition_cols)
        )

    def _declare(self, schema: StructType, keep_columns: bool = True) -> None:
        self._check_ownership()
        stored_schema = self.note("schema")
        if stored_schema is not None and keep_columns:
            schema = _merge_schemas(StructType.fromJson(stored_schema), schema)
        if schema.jsonValue() != stored_schema:
            self._folder.create()
            self.set_note("layout", self.spec.layout)
            self.set_note("schema", schema.jsonValue())

    def _check_ownership(self) -> None:
        if not self.exists() and any(self._folder.names()):
            raise FileExistsError(
                f"{self.path} holds files but is no warehouse table; not writing over them"
            )
        if (stored_layout := self.note("layout")) not in (None, self.spec.layout):
            raise FileExistsError(
                f"{self.path} holds a table with the layout {stored_layout}; not writing over it"
            )

    def _schema(self) -> StructType:
        stored_schema = self.note("schema")
        if stored_schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return StructType.fromJson(stored_schema)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.spec.partition_by, self.spec.derive())
            if self.spec.derive
            else rows
        )

    def _partitions_in(self, folder: Folder) -> set[str]:
        names = [
            name for name in folder.names() if not name.startswith(_HIDDEN_PREFIXES)
        ]
        return {
            name.partition("=")[2] if self.spec.partition_by else _NULL_PARTITION
            for name in names
        }

    def _partition_path(self, value: str) -> str:
        return (
            f"{self.path}/{self.spec.partition_by}={value}"
            if self.spec.partition_by
            else self.path
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Reject type changes, since all files must use the same types."""
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if (
            field.name in existing_types
            and existing_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"Column {field.name} is stored as {existing_types[field.name]} and cannot change its type"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )
