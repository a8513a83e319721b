"""Catalog of the source tables that jobs read, looked up by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """Source tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    ``overrides`` maps a table name to an alternative Parquet path or to a DataFrame, such as one returned by
    :func:`fleetlens.sources.database.read_database`.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: Mapping[str, DataFrame | str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        return (
            self.spark.read.load(path, "parquet", SOURCE_SCHEMAS.get(name))
            if path
            else self.overrides[name]
        )

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if it is overridden with a DataFrame."""
        source = (
            self.overrides[name]
            if name in self.overrides
            else f"{self._folder(name)}/{name}.parquet"
        )
        return source.rstrip("/") if isinstance(source, str) else None

    def files(self, name: str) -> DataFrame | None:
        """List the path, size and modification time of the table's files without opening them.

        Returns None if the table has no :meth:`path`.
        """
        if not (path := self.path(name)):
            return None
        metadata_df = self.spark.read.load(path, "binaryFile").select("_metadata.*")
        files_df = metadata_df.select(
            "file_path", "file_size", "file_modification_time"
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream of both existing and new files, regardless of file age."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        parent, slash, basename = (
            self.path(name) or f"{self._folder(name)}/{name}.parquet"
        ).rpartition("/")
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{parent}{slash}{{{basename}}}")

    def with_tables(self, **tables: DataFrame | str) -> Sources:
        return replace(self, overrides={**self.overrides, **tables})

    def landed_since(self, cutoff: datetime) -> Sources:
        """Return a copy that excludes backend responses fetched before ``cutoff``."""
        return self.with_tables(
            backend_responses=self["backend_responses"].filter(
                F.col("fetched_at") >= cutoff
            )
        )

    def _folder(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"No source table named {name!r}")
        return self.folder.rstrip("/")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named source tables from ``folder``."""
    sources = Sources(spark, folder)
    return [sources[name] for name in names]
