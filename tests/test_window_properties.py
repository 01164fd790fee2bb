"""Properties of window selection, checked on generated file listings against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.operators.selection import changed_folders, mtime_window_filter

UTC = timezone.utc
BASE = datetime(2024, 1, 1, tzinfo=UTC)

listing = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 30 * 24 * 3600 * 1000)),  # (folder, mtime in ms)
    min_size=1,
    max_size=40,
)
cuts = st.lists(st.integers(1, 30 * 24 * 3600 * 1000), min_size=1, max_size=5, unique=True)


def _frame(spark, files):
    rows = [(f"p{i}", str(folder), BASE + timedelta(milliseconds=ms)) for i, (folder, ms) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, folder string, mtime timestamp")


@settings(max_examples=8, deadline=None)
@given(files=listing, boundaries=cuts)
def test_adjacent_windows_select_each_file_exactly_once(spark, files, boundaries):
    df = _frame(spark, files)
    edges = [BASE] + [BASE + timedelta(milliseconds=b) for b in sorted(boundaries)] + [BASE + timedelta(days=31)]
    seen = []
    for start, end in zip(edges, edges[1:]):
        seen += [r.path for r in mtime_window_filter(df, start, end).collect()]
    assert sorted(seen) == sorted(f"p{i}" for i in range(len(files)))


@settings(max_examples=8, deadline=None)
@given(files=listing, start_ms=st.integers(0, 30 * 24 * 3600 * 1000), width_ms=st.integers(1, 5 * 24 * 3600 * 1000))
def test_changed_folders_matches_brute_force(spark, files, start_ms, width_ms):
    df = _frame(spark, files)
    start = BASE + timedelta(milliseconds=start_ms)
    end = start + timedelta(milliseconds=width_ms)
    got = sorted(r.path for r in changed_folders(df, start, end, folder_keys=("folder",)).collect())
    changed = {folder for folder, ms in files if start_ms <= ms < start_ms + width_ms}
    want = sorted(f"p{i}" for i, (folder, ms) in enumerate(files) if folder in changed and ms < start_ms + width_ms)
    assert got == want
