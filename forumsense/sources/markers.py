"""Commit markers: small records saying that a write finished.

A writer first writes its data to a new folder, then records a marker that
names it. Readers only follow markers, so they never see a half-written
folder. Each marker is its own folder named ``<commit number, 20 digits>-<tag
digest>``: the newest marker, or the newest one with a given tag, is found
from the folder listing alone, without opening every marker, so lookups stay
cheap when markers pile up (one per stream batch, say). Commits are numbered in
order, so no machine's clock decides which is newest. Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SCHEMA = "target string, tag string, committed_at double, covers array<string>"


def _digest(tag: str) -> str:
    return hashlib.sha256(tag.encode("utf-8")).hexdigest()[:24]


def write_marker(spark: SparkSession, folder: str, target: str, tag: str, covers: list[str] | None = None) -> None:
    """Record that ``target`` is finished, under ``tag``; ``covers`` names targets whose rows it holds."""
    row = spark.createDataFrame([(target, tag, time.time(), covers or [])], _SCHEMA)
    number = max((int(_name(f).split("-")[0]) for f in _files(spark, folder, "*")), default=0) + 1
    name = f"{number:020d}-{_digest(tag)}"
    row.coalesce(1).write.mode("errorifexists").json(f"{folder.rstrip('/')}/{name}")


def _name(file: str) -> str:
    """The marker folder that ``file`` lies in."""
    return file.rsplit("/", 2)[-2]


def path_is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    try:
        files = spark.read.schema(_SCHEMA).json(f"{folder.rstrip('/')}/{pattern}").inputFiles()
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return []
    return [f for f in files if f.endswith(".json")]


def newest_target(spark: SparkSession, folder: str, tag: str | None = None) -> str | None:
    """The target of the newest marker (with ``tag``, when given), or None."""
    files = _files(spark, folder, "*" if tag is None else f"*-{_digest(tag)}")
    if not files:
        return None
    newest = max(files, key=_name)
    return spark.read.schema(_SCHEMA).json(newest).first()["target"]


def has_tag(spark: SparkSession, folder: str, tag: str) -> bool:
    return bool(_files(spark, folder, f"*-{_digest(tag)}"))


def all_targets(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The targets of all markers, oldest first, with the targets that each one covers."""
    files = sorted(_files(spark, folder, "*"), key=_name)
    if not files:
        return {}
    rows = spark.read.schema(_SCHEMA).json(files).select("target", "covers", "_metadata.file_path").collect()
    return {r["target"]: r["covers"] or [] for r in sorted(rows, key=lambda r: _name(r["file_path"]))}
