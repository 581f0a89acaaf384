"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if "datetime" in str(out[c].dtype):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]").astype(str)
        elif out[c].dtype == object and out[c].map(lambda v: isinstance(v, (dt.date, pd.Timestamp))).any():
            out[c] = out[c].map(lambda v: None if v is None or v is pd.NaT else str(pd.Timestamp(v).date()))
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(
        normalise(actual), normalise(expected), check_dtype=False, check_exact=False, rtol=rtol
    )
