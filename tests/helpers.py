"""Comparison of result tables from Spark and from reference SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_extension_array_dtype(s) and (pd.api.types.is_bool_dtype(s) or not pd.api.types.is_numeric_dtype(s)):
            vals = [None if pd.isna(v) else (bool(v) if isinstance(v, (bool, np.bool_)) else v) for v in s]
            out[c] = pd.Series(vals, index=s.index, dtype=object)
            s = out[c]
        if s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else
                           (_text(v) if not isinstance(v, (list, np.ndarray)) else str(list(v))))
        elif str(s.dtype).startswith("datetime"):
            fmt = "%Y-%m-%d" if (s.dropna() == s.dropna().dt.normalize()).all() else "%Y-%m-%d %H:%M:%S"
            out[c] = s.dt.strftime(fmt).where(s.notna(), None)
        elif s.dtype == bool:
            out[c] = s.astype(object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6):
    """Rows equal as bags: exact for text, dates and integers, close for floats."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(pd.to_numeric(a[c], errors="coerce"))
              and not pd.api.types.is_integer_dtype(a[c]) and a[c].dtype != object]
    keys = [c for c in a.columns if c not in floats]
    for df in (a, e):
        for c in floats:
            df[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
    a = a.assign(**{f"_k{i}": a[c].astype(str) for i, c in enumerate(keys)})
    e = e.assign(**{f"_k{i}": e[c].astype(str) for i, c in enumerate(keys)})
    order = [f"_k{i}" for i in range(len(keys))] + floats
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    e = e.sort_values(order, na_position="first").reset_index(drop=True)
    for c in keys:
        av = a[c].astype(str).tolist()
        ev = e[c].astype(str).tolist()
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if x != y and not _num_equal(x, y)]
        assert not bad, f"column {c} differs at rows {bad[:5]}: {[av[i] for i in bad[:5]]} vs {[ev[i] for i in bad[:5]]}"
    for c in floats:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        ok = both_nan | np.isclose(x, y, rtol=rel, atol=abs_)
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"


def _text(v) -> str:
    if hasattr(v, "strftime"):
        has_time = hasattr(v, "hour") and (v.hour or v.minute or v.second)
        return v.strftime("%Y-%m-%d %H:%M:%S" if has_time else "%Y-%m-%d")
    return str(v)


def _num_equal(x: str, y: str) -> bool:
    try:
        return abs(float(x) - float(y)) <= 1e-6 * max(1.0, abs(float(y)))
    except ValueError:
        return False
