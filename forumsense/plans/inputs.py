"""The input folder layout: one table per file, named after the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forumsense.sources import ingest
from forumsense.sources.markers import path_is_missing

TABLES = ("comments", "submissions", "hand_labels", "state_names")


@dataclass(frozen=True)
class InputFolder:
    """A folder holding ``comments``, ``submissions``, ``hand_labels`` and ``state_names``.

    By default each table is ``<root>/<table>.<ext>``. ``files`` names a
    table's file explicitly instead (relative to ``root`` or absolute), for
    raw crawls such as ``comments.json.bz2``, ``submissions.json.bz2`` and a
    ``labels.csv``; the format follows each file's extension.
    """

    root: str
    ext: str = "parquet"
    files: tuple[tuple[str, str], ...] = ()

    def path(self, table: str) -> str:
        named = dict(self.files).get(table)
        if named is None:
            return f"{self.root.rstrip('/')}/{table}.{self.ext}"
        if "://" in named or named.startswith("/"):
            return named
        return f"{self.root.rstrip('/')}/{named}"

    def comments(self, spark: SparkSession) -> DataFrame:
        return ingest.read_comments(spark, self.path("comments"))

    def submissions(self, spark: SparkSession) -> DataFrame:
        return ingest.read_submissions(spark, self.path("submissions"))

    def hand_labels(self, spark: SparkSession) -> DataFrame:
        return ingest.read_hand_labels(spark, self.path("hand_labels"))

    def regions(self, spark: SparkSession) -> DataFrame:
        """The region table of the folder, or the built-in list when it has none."""
        try:
            return ingest.read_regions(spark, self.path("state_names"))
        except AnalysisException as e:
            if not path_is_missing(e):
                raise
            return ingest.default_regions(spark)

    def file_key(self, spark: SparkSession, table: str) -> str | None:
        """Names the files of a table with their sizes and times; None if there are none.

        A file replaced in place gives another key. Only the listing is read.
        """
        try:
            files = (spark.read.format("binaryFile").load(self.path(table))
                     .select("path", "length", "modificationTime").collect())
        except AnalysisException as e:
            if not path_is_missing(e):
                raise
            return None
        return repr(sorted((f["path"], f["length"], str(f["modificationTime"])) for f in files))

    def key(self, spark: SparkSession) -> str:
        """Identifies these inputs when deciding whether a stored stage can be reused."""
        return repr([(t, self.path(t), self.file_key(spark, t)) for t in TABLES])
