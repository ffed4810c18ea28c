"""Late-line report checked line by line in Python."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from adpulse.operators import ingest as ops
from adpulse.schema import LOG_COLUMNS


def _line(t):
    values = {"sessionid": "s", "requestdate": t}
    return ",".join(values.get(c, "") for c in LOG_COLUMNS)


def test_late_lines(spark):
    # Made-up file names and times for the test.
    f1 = "bidlog/node00/2026-05-14/2026-05-14_05.log.bz2"
    f2 = "bidlog/node01/unknown.log.bz2"
    rows = [
        (f1, 1, _line("2026-05-14 05:10:00")),   # on time
        (f1, 2, _line("2026-05-14 04:30:00")),   # 0.5 h early: within the allowance
        (f1, 3, _line("2026-05-13 05:00:00")),   # 24 h late
        (f1, 4, _line("2026/05/14 01:00:00")),   # 4 h late, slashes
        (f1, 5, _line(str(int(datetime(2026, 5, 14, 2, tzinfo=timezone.utc).timestamp() * 1000)))),  # 3 h late
        (f1, 6, _line("garbage")),
        (f1, 7, "too,short"),
        (f2, 1, _line("2026-05-14 05:10:00")),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.file_name: r for r in ops.late_lines(lines).collect()}
    assert (got[f1].kept, got[f1].timed, got[f1].late) == (6, 5, 3)
    assert abs(got[f1].max_late_hours - 24.0) < 1e-9
    assert (got[f2].kept, got[f2].timed, got[f2].late, got[f2].max_late_hours) == (1, 1, 0, None)
