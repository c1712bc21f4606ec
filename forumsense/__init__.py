"""Sentiment analytics over forum comments, built on Spark DataFrames.

The package cleans comment text into punctuation-aware n-grams, learns a
term vocabulary and two logistic-regression classifiers (positive and
negative) from hand-labelled comments, scores the corpus, and reports the
positive and negative shares overall and by day, region, story score,
comment score and story title.

Sub-packages:

* ``sources``   -- readers, writers, staged tables and ingest checks
* ``functions`` -- column expressions (text cleaning, ids, days, hashing)
* ``operators`` -- DataFrame-to-DataFrame steps (joins, samples, reports, models)
* ``plans``     -- whole jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

from forumsense.session import build_session, work_root, fresh_dir

__all__ = ["build_session", "work_root", "fresh_dir"]
