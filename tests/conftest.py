import math
import os
from datetime import datetime, timezone

import pytest

from flowsentry.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("flowsentry-tests", "*", 8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    """Comparable form of a result value: floats to 10 significant digits, UTC datetimes."""
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v

    return repr(tuple(coarse(v) for v in row))


def assert_rows_match(got: list, want: list) -> None:
    """Row lists equal up to order, with floats compared at 1e-9 relative or absolute."""
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert _close(g, w), (g, w)
