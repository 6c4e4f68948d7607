from lanetide.operators.series_audit import audit_series
from lanetide.operators.temporal import with_clock_parts
from tests.comparing import assert_same_rows

SCHEMA = "row_id bigint, geohash string, day int, clock string, demand double"


def test_audits_series_with_gap_across_midnight(table):
    times = [
        (1, "23:00"),
        (1, "23:15"),
        (2, "0:30"),
        (1, "23:29"),
        (2, "0:30"),
        (2, "24:00"),
        (2, "0:45"),
    ]
    rows = [
        (n, "cell", *time, 0.5 if 0 < n < 4 else n / 10) for n, time in enumerate(times)
    ]
    audit = audit_series(
        with_clock_parts(table([*rows, (9, "unread", 1, "noon", 0.1)], SCHEMA)),
        lags=(1, 2),
    )
    assert_same_rows(
        audit.collect(),
        [("cell", 7, 1, 4, 2, 1, 4, 1, 3, 2, 0), ("unread", 1, 1, *[0] * 8)],
    )
    assert audit_series(with_clock_parts(table([], SCHEMA)), lags=(1,)).isEmpty()


def test_runs_lags_and_late_rows_span_slices_of_skewed_cell(large_table):
    """Audit 1,000 consecutive slots with a constant run of 600, where the slot at index 900 arrives first."""
    rows = [
        (
            0 if n == 900 else n + 1,
            "cell",
            n // 96,
            f"{n % 96 // 4}:{n % 4 * 15}",
            0.0 if 150 <= n < 750 else n + 1.0,
        )
        for n in range(1000)
    ]
    audit = audit_series(with_clock_parts(large_table(rows, SCHEMA)), lags=(48,))
    assert_same_rows(audit.collect(), [("cell", 1000, 0, 1000, 0, 0, 0, 900, 600, 952)])
