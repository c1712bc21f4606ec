"""Resumable stages: compute a table once, reuse it on a rerun.

A stage lives in its own folder. Each attempt writes to a new sub-folder and,
only once the write has finished, records a commit marker naming that
attempt and the fingerprint of its parameters. A rerun reuses the newest
committed attempt whose fingerprint matches; an attempt without a marker
(a run that stopped mid-write) is never read, so it is simply rebuilt.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumsense.sources.markers import newest_target, write_marker

_MARKERS = "commits"


# Layout version of everything the stages store; raising it makes older stored
# stages unusable for reuse, so they are rebuilt instead of misread.
STORE_FORMAT = 5


def fingerprint(**params) -> str:
    """A short, stable digest of a stage's parameters and the store format."""
    text = json.dumps({"format": STORE_FORMAT, **params}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def committed_attempt(spark: SparkSession, stage_dir: str, fp: str) -> str | None:
    """The folder of the newest finished attempt with fingerprint ``fp``, if any."""
    return newest_target(spark, f"{stage_dir}/{_MARKERS}", fp)


def newest_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The folder of the newest finished attempt, whatever its parameters."""
    return newest_target(spark, f"{stage_dir}/{_MARKERS}")


def new_attempt(stage_dir: str) -> str:
    return f"{stage_dir}/attempt-{uuid.uuid4().hex}"


def commit(spark: SparkSession, stage_dir: str, attempt: str, fp: str) -> None:
    """Record that ``attempt`` finished; called only after its write returned."""
    write_marker(spark, f"{stage_dir}/{_MARKERS}", attempt, fp)


def load_or_compute(spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame],
                    fp: str = "", fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """Reuse the stage's finished table, or compute, store and commit it.

    Returns the table as re-read from storage (so later steps never repeat
    the work that built it) and whether it was reused.
    """
    done = committed_attempt(spark, stage_dir, fp)
    if done is not None:
        return spark.read.format(fmt).load(done), True
    attempt = new_attempt(stage_dir)
    build().write.mode("errorifexists").format(fmt).save(attempt)
    commit(spark, stage_dir, attempt, fp)
    return spark.read.format(fmt).load(attempt), False


def load_or_run(spark: SparkSession, stage_dir: str, run: Callable[[str], None],
                fp: str = "") -> tuple[str, bool]:
    """Like ``load_or_compute`` for artefacts that are not one table (models, reports).

    ``run(folder)`` writes everything into the given new folder; the folder of
    the finished attempt is returned.
    """
    done = committed_attempt(spark, stage_dir, fp)
    if done is not None:
        return done, True
    attempt = new_attempt(stage_dir)
    run(attempt)
    commit(spark, stage_dir, attempt, fp)
    return attempt, False
