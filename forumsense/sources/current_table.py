"""A current-comments table kept up to date by upserts.

An upsert writes only its own rows, one per key, and then commits a marker
naming them, so it costs as much as the batch and a failed one leaves no trace.
Reading merges the last complete copy with the increments that it does not
cover; ``compact`` stores that merged table as a new complete copy, to keep
reading cheap. A complete copy's marker names what it was made from, so upserts
that finish while it is being written are still read after it. Markers carry a
tag (for example a stream's batch) so that a replayed batch is skipped.
Nothing is overwritten or deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.operators.relational import latest_versions, merge_versions
from forumsense.operators.sizing import broadcast_if_small
from forumsense.sources.files import write_parquet
from forumsense.sources.markers import all_targets, has_tag, write_marker


class CurrentTable:
    def __init__(self, spark: SparkSession, folder: str, key: str = "id",
                 version: str = "retrieved_on"):
        self.spark, self.folder, self.key, self.version = spark, folder.rstrip("/"), key, version

    def has_tag(self, tag: str) -> bool:
        return has_tag(self.spark, f"{self.folder}/commits", tag)

    def increments(self) -> tuple[str | None, list[str]]:
        """The last complete copy and the increments that it does not cover."""
        targets = all_targets(self.spark, f"{self.folder}/commits")
        complete = next((t for t in reversed(targets) if "/complete/" in t), None)
        covered, open_ = set(), [complete]
        while open_:  # a copy made from an earlier one covers what that one covers
            found = [t for t in targets.get(open_.pop(), []) if t not in covered]
            covered.update(found)
            open_ += found
        return complete, [t for t in targets if "/complete/" not in t and t not in covered]

    def read(self) -> DataFrame:
        return self._merged(*self.increments())

    def _merged(self, complete: str | None, later: list[str]) -> DataFrame:
        if complete is None and not later:
            raise FileNotFoundError(f"no committed version under {self.folder}")
        if complete is None:
            return latest_versions(self.spark.read.parquet(*later), self.key, self.version)
        current = self.spark.read.parquet(complete)
        if not later:
            return current
        return merge_versions(current, self.spark.read.parquet(*later), self.key, self.version)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The current rows of the keys in ``keys``, a table of that one column without repeats.

        If the keys fit a broadcast, stored rows of other keys are dropped where
        they are read, and only the rest is merged.
        """
        complete, later = self.increments()
        parts = [p for p in (complete, *later) if p]
        if not parts:
            raise FileNotFoundError(f"no committed version under {self.folder}")
        stored = self.spark.read.parquet(*parts)
        wanted = broadcast_if_small(keys.select(F.col(self.key).alias("_wanted")))
        return latest_versions(stored.join(wanted, F.col(self.key).eqNullSafe(F.col("_wanted")), "left_semi"),
                               self.key, self.version)

    def _write(self, df: DataFrame, kind: str, tag: str, covers: list[str] | None = None) -> None:
        path = f"{self.folder}/{kind}/{uuid.uuid4().hex}"
        write_parquet(df, path)
        write_marker(self.spark, f"{self.folder}/commits", path, tag, covers)

    def create(self, base: DataFrame, tag: str = "base") -> None:
        """Store the current table of a first batch: one row per key, newest version."""
        self._write(latest_versions(base, self.key, self.version), "complete", tag)

    def upsert(self, increment: DataFrame, tag: str | None = None) -> bool:
        """Take in ``increment`` by key; an older row never replaces a newer one.

        Returns False (and changes nothing) when ``tag`` was already applied.
        """
        if tag is not None and self.has_tag(tag):
            return False
        self._write(latest_versions(increment, self.key, self.version), "increments",
                    tag or uuid.uuid4().hex)
        return True

    def compact(self) -> None:
        """Store the merged table as a complete copy, unless nothing came after the last one."""
        complete, later = self.increments()
        if later:
            self._write(self._merged(complete, later), "complete", f"compact-{uuid.uuid4().hex}",
                        [p for p in (complete, *later) if p])
