"""Random change logs: the history equals a brute-force model, split or not."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.scd2 import scd2_history

OPEN = dt.datetime(9999, 12, 31)
BASE = dt.datetime(2025, 1, 1)
# Cursor spellings made up for the test: text, epoch milliseconds, 'T' form and unreadable text.
CURSORS = ["2025-01-01 00:00:00", "2025-01-02 00:00:00.5", "1735776000000", "2025-01-03T00:00:00",
           "2025-01-02 00:00:00", "n/a", "", None, "2025-02-30 00:00:00"]
FLAGS = ["true", "f", " YES ", "0", None, "maybe"]


def parse(c):
    if c is None:
        return None
    if c.isdigit():
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(c))
    try:
        return dt.datetime.fromisoformat(c.replace("T", " ")) if len(c) >= 19 else None
    except ValueError:
        return None


def model(rows):
    """History by the definition: distinct data rows per key, ordered, chained."""
    first = {}
    for k, v, cur, flag, ing in rows:
        vt = parse(cur)
        if vt is None:
            continue
        deleted = (flag or "").strip().lower() in ("true", "t", "1", "yes", "y")
        data = (k, v, cur, deleted)
        first[data] = min(first.get(data, ing), ing)
    out = []
    for key in sorted({d[0] for d in first}):
        versions = sorted(((parse(d[2]), first[d], d) for d in first if d[0] == key),
                          key=lambda x: (x[0], x[1], (x[2][1] is not None, x[2][1] or ""),
                                         x[2][2], x[2][3]))
        for i, (vt, _, d) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else OPEN
            out.append((d[0], d[1], d[2], d[3], vt, nxt, i + 1 == len(versions), i + 1))
    return sorted(out, key=str)


row = st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]), st.sampled_from(CURSORS),
                st.sampled_from(FLAGS), st.integers(0, 5).map(lambda h: BASE + dt.timedelta(hours=h)))


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_history_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "k long, v string, updated_at string, is_deleted string, "
                                     "ingested_at timestamp_ntz")
    want = model(rows)
    for hot in (None, 2):
        got = sorted((tuple(r) for r in scd2_history(df, ["k"], lineage=("ingested_at",),
                                                     hot_rows=hot).collect()), key=str)
        assert got == want
