"""A merge-on-read Parquet table whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.sources import files
from tierwise.sources.buckets import read_for_join, write_bucketed
from tierwise.sources.literals import literal_table
from tierwise.sources.outputs import replacing, archive_folder

_SNAPSHOTS_DIR = "snapshots"
_CHANGES_DIR = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a snapshot plus one directory of changes per later version.

    A directory is visible only once it has a commit marker, and rewriting a version replaces only that
    directory. Writes are therefore idempotent: a retried or replayed batch gives the same table as a single run.

    For each key, the row with the greatest ``sequence`` values is kept, with ties going to the latest version.
    If its ``tombstone`` column is true, the key is deleted. After ``compact_after`` versions of changes, the
    table is compacted into a new snapshot. Unless ``keep_history`` is set, everything older than the last two
    snapshots is archived to keep directory listings small. Set ``bucketed`` to bucket snapshots by key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    sequence: tuple[str, ...] = ()
    tombstone: str | None = None
    compact_after: int = 20
    keep_history: bool = False
    bucketed: bool = False

    def last_version(self) -> int | None:
        """Return the highest committed version, or None if there are no commits."""
        return max((version for version, _ in self._live_commits(None)), default=None)

    def replace(self, version: int, df: DataFrame) -> None:
        """Write ``df``, which must have one row per key, as a full snapshot at ``version``."""
        self._write(version, _SNAPSHOTS_DIR, df)
        if not self.keep_history:
            min_retained_version = min(
                self._live_commits(version - 1), default=(version, _CHANGES_DIR)
            )[0]
            for old_version, kind in self._folders():
                if old_version < min_retained_version:
                    archive_folder(self.spark, self._folder(old_version, kind))

    def merge(self, version: int, changes: DataFrame) -> None:
        """Upsert or delete the keys in ``changes``, which must have one row per key."""
        self._write(version, _CHANGES_DIR, changes)
        if len(self._live_commits(version)) > self.compact_after:
            self.replace(version, self._winners(version))

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version or version ``as_of``, optionally filtered to the distinct ``keys``.

        A bucketed snapshot is scanned but never shuffled, regardless of the number of keys.
        """
        return self._present(self._winners(as_of, keys))

    def difference(self, version: int) -> DataFrame:
        """Return the before images (``sign`` -1) and after images (``sign`` 1) of the keys merged at ``version``."""
        changes = self._stack([(version, _CHANGES_DIR)])
        previous = self._stack(self._live_commits(version - 1), changes)
        row = self._by_precedence(changes)
        changelog = (
            previous.unionByName(changes)
            .groupBy(self.key)
            .agg(
                sf.expr(f"max({row}) FILTER (WHERE _version < {version}) AS old"),
                sf.expr(f"max({row}) AS new"),
            )
            .selectExpr(self.key, "stack(2, -1, old, 1, new) AS (sign, _row)")
            .filter("_row IS NOT NULL")
        )
        return self._present(
            changelog.select(self.key, "_row.*", "sign").drop("_version")
        )

    def _winners(self, as_of: int | None, keys: DataFrame | None = None) -> DataFrame:
        commits = self._live_commits(as_of)
        df = self._stack(commits, keys)
        if len(commits) > 1:
            latest = df.groupBy(self.key).agg(
                sf.expr(f"max({self._by_precedence(df)}) AS _row")
            )
            df = latest.select(self.key, "_row.*").select(*df.columns)
        return df.drop("_version")

    def _by_precedence(self, df: DataFrame) -> str:
        """Build a SQL struct of the non-key columns that sorts by ``sequence``, then by version."""
        order_columns = [*self.sequence, "_version"]
        value_columns = [
            column for column in df.columns if column not in (self.key, *order_columns)
        ]
        return f"struct({', '.join(order_columns + value_columns)})"

    def _present(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"NOT {self.tombstone}").drop(self.tombstone)
            if self.tombstone
            else df
        )

    def _stack(
        self, commits: list[tuple[int, str]], keys: DataFrame | None = None
    ) -> DataFrame:
        paths = {version: self._folder(version, kind) for version, kind in commits}
        dfs = {
            version: read_for_join(self.spark, path, self.schema, self.key)
            for version, path in paths.items()
        }
        dfs = dfs or {0: literal_table(self.spark, [], self.schema)}
        combined = reduce(
            DataFrame.union,
            [df.withColumn("_version", sf.lit(v)) for v, df in dfs.items()],
        )
        return (
            combined
            if keys is None
            else combined.join(keys.select(self.key), self.key, "left_semi")
        )

    def _live_commits(self, as_of: int | None) -> list[tuple[int, str]]:
        """List the (version, kind) of each commit up to ``as_of``, from the newest back to the latest snapshot."""
        commits = []
        for version, kind in self._folders():
            if (as_of is None or version <= as_of) and files.exists(
                self.spark, self._marker(version, kind)
            ):
                commits.append((version, kind))
                if kind == _SNAPSHOTS_DIR:
                    break
        return commits

    def _folders(self) -> list[tuple[int, str]]:
        paths = files.glob(
            self.spark, f"{self.path}/{{{_SNAPSHOTS_DIR},{_CHANGES_DIR}}}/[0-9]*"
        )
        return sorted(
            (
                (int(version), kind)
                for *_, kind, version in (path.split("/") for path in paths)
            ),
            reverse=True,
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{kind}/{version}"

    def _marker(self, version: int, kind: str) -> str:
        return f"{self._folder(version, kind)}/_COMMITTED"

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        with replacing(self.spark, self._folder(version, kind)) as staging_dir:
            if self.bucketed and kind == _SNAPSHOTS_DIR:
                write_bucketed(df, staging_dir, self.key)
            else:
                df.write.mode("overwrite").parquet(staging_dir)
        files.make_folder(self.spark, self._marker(version, kind))
