"""Each job with reference SQL returns the same rows as that SQL run in DuckDB.

The SQL states the result directly over the raw tables; the Spark job
builds it through the library's operators.  Both run over the smallest
table folder and over the folder of odd rows (nulls, repeats, repeated
keys); REFERENCE_SQL_FOLDERS (comma-separated folder names) picks others.
"""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from matchflow.plans import jobs
from matchflow.plans.reference import reference_sql

QUERIES = reference_sql()


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(object).where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s) or s.dtype == object and s.map(
            lambda v: isinstance(v, (int, float, np.integer, np.floating))
        ).any():
            try:
                s = pd.to_numeric(s).astype("float64").round(9)
            except (TypeError, ValueError):
                pass
        else:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        out[c] = s
    key = out.astype(str)
    order = key.sort_values(list(key.columns)).index
    return out.loc[order].reset_index(drop=True)


@pytest.mark.parametrize("folder", os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_result(root, QUERIES[name])
    assert sorted(want.columns) == sorted(got.columns)
    columns = list(got.columns)
    got_n, want_n = normalise(got, columns), normalise(want, columns)
    assert len(got_n) == len(want_n)
    pd.testing.assert_frame_equal(got_n, want_n, check_dtype=False, atol=1e-7, rtol=1e-7)
