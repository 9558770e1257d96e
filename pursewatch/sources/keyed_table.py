"""Upserts into plain Parquet, for results that change a few rows at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pursewatch.primitives.joins import join_null_safe, join_sparse
from pursewatch.primitives.storage import (
    SUCCESS_MARKER_OPTIONS,
    claim,
    list_committed_folders,
    materialise,
    read_metadata,
    read_table,
    write_metadata,
)

CHANGES_PER_SNAPSHOT = 16

# JSON serialisation would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus versioned change sets.

    An upsert writes only its input rows. A version becomes visible once Spark has committed its
    folder, so an interrupted job changes nothing, and rewriting a version (a replayed micro-batch)
    is idempotent. Superseded versions are retained for readers that still use them. Concurrent
    writers are not supported. Files are sorted by ``sorted_by``, if given, to enable data skipping
    for filters on those columns.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    sorted_by: Sequence[str] = ()

    @classmethod
    def like(cls, df: DataFrame, folder: str, keys: Sequence[str]) -> "KeyedTable":
        """Return a table in ``folder`` with the schema of ``df``."""
        return cls(df.sparkSession, folder, df.schema.toNullable().toDDL(), keys)

    def exists(self) -> bool:
        return bool(self._versions()["snapshot"])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Most of the snapshot avoids a shuffle, and change sets shuffle only the columns in use.
        """
        versions = self._versions(before)
        if not versions["snapshot"]:
            return self._nothing()
        snapshot_df = self._read("snapshot", versions["snapshot"][0]).select(
            self._fields.names
        )
        if not versions["changes"]:
            return snapshot_df
        changes_df = reduce(
            DataFrame.union, (self._read("changes", v) for v in versions["changes"])
        )
        latest_first_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        latest_df = changes_df.withColumn(
            "_place", F.row_number().over(latest_first_window)
        ).filter("_place = 1")
        unchanged_df = join_sparse(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(
            latest_df.filter("NOT _deleted").select(self._fields.names)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        version = self._next_version() if version is None else version
        self._write(df.to(self._fields), "snapshot", version)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert ``df`` by key, treating rows that match ``delete_where`` as deletes."""
        version = self._next_version() if version is None else version
        changes_df = df.selectExpr("*", f"({delete_where}) IS TRUE AS _deleted")
        if not self._versions(before=version)["snapshot"]:
            self.replace(changes_df.filter("NOT _deleted"), version)
            return
        self._write(changes_df.to(self._stored_schema), "changes", version)
        if len(self._versions()["changes"]) >= CHANGES_PER_SNAPSHOT:
            self.replace(self.read(), version)

    def align(self, source_df: DataFrame) -> None:
        """Sync the table to ``source_df``, writing only inserted, updated and deleted rows.

        Rows are first compared by SHA-256 hash, so only changed rows are shuffled in full.
        """
        if not self.exists():
            self.replace(source_df)
            return
        compared_dfs = self.read(), source_df.to(self._fields)
        row_hash = F.unhex(
            F.sha2(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)
        )
        hashed_dfs = (
            df.select(*self.keys, row_hash.alias("_digest")) for df in compared_dfs
        )
        changed_keys_df = materialise(self._differing(*hashed_dfs).select(*self.keys))
        old_df, new_df = (
            join_sparse(df, changed_keys_df, self.keys, "left_semi")
            for df in compared_dfs
        )
        self.upsert(self._differing(old_df, new_df), delete_where="_gone")

    def _differing(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return inserted and updated rows from ``new_df``, plus deleted rows flagged ``_gone``."""
        old_df = old_df.selectExpr(*self.keys, "struct(*) AS _old")
        new_df = new_df.selectExpr(*self.keys, "struct(*) AS _new")
        diff_df = join_null_safe(old_df, new_df, self.keys, "full").filter(
            "_old IS DISTINCT FROM _new"
        )
        changes_df = diff_df.selectExpr(
            "coalesce(_new, _old) AS _row", "_new IS NULL AS _gone"
        )
        return changes_df.select("_row.*", "_gone")

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _stored_schema(self) -> StructType:
        return StructType(list(self._fields)).add("_deleted", "boolean")

    def _nothing(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._fields
        ]
        return self.spark.range(1).select(null_columns).limit(0)

    def _versions(self, before: int | None = None) -> dict[str, list[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it.

        A manifest tracks recent versions, so the folder is listed only when older ones are needed.
        """
        versions = _get_versions_since_snapshot(
            read_metadata(self.spark, self._note) or [], before
        )
        if versions["snapshot"]:
            return versions
        return _get_versions_since_snapshot(
            list_committed_folders(self.spark, self.folder), before
        )

    def _next_version(self) -> int:
        versions = self._versions()
        return max(versions["snapshot"] + versions["changes"], default=-1) + 1

    def _read(self, kind: str, version: int) -> DataFrame:
        stored_df = read_table(
            self.spark, self._path(kind, version), self._stored_schema
        )
        return stored_df.withColumn("_version", F.lit(version))

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        claim(self.spark, self.folder)
        path = self._path(kind, version)
        folder_name = path.rpartition("/")[2]
        committed = read_metadata(self.spark, self._note) or list_committed_folders(
            self.spark, self.folder
        )
        if folder_name in committed:
            write_metadata(
                self.spark,
                self._note,
                [name for name in committed if name != folder_name],
            )
        output_df = df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        output_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, "overwrite")
        write_metadata(
            self.spark,
            self._note,
            sorted({*committed, folder_name})[-2 * CHANGES_PER_SNAPSHOT :],
        )

    @property
    def _note(self) -> str:
        return f"{self.folder}/_recent_versions.json"

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{version:010d}-{kind}"


def _get_versions_since_snapshot(
    folder_names: Sequence[str], before: int | None
) -> dict[str, list[int]]:
    versions: dict[str, list[int]] = {"snapshot": [], "changes": []}
    for name in sorted(folder_names):
        version, kind = name.split("-")
        if before is not None and int(version) >= before:
            break
        if kind == "snapshot":
            versions = {"snapshot": [], "changes": []}
        versions[kind].append(int(version))
    return versions
