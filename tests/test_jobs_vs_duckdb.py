"""Each job over the sf0.01 tables equals its DuckDB statement."""

import math

import duckdb
import pytest

from forumsense.plans import duckdb_sql, jobs

TABLES = ("comments", "submissions", "hand_labels", "state_names")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "date":
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_JOB))
def test_job_equals_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = _sorted(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    rel = con.sql(duckdb_sql.BY_JOB[name])
    want = _sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    assert got == want
