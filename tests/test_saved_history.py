import random
from math import inf, nan
from statistics import median

import pytest

from lanetide.models.persistence import load_step, save_step
from lanetide.operators import rank_counts, saved_history
from lanetide.operators.history import History, rolling
from lanetide.operators.rank_counts import RankCounts
from lanetide.operators.saved_history import SavedHistory
from lanetide.operators.temporal import with_clock_parts
from lanetide.runtime import small_table
from tests.comparing import assert_same_rows
from tests.plans import count_partitions_read

HISTORY = History((1, 5), rolling("max", 3), expanding=True)
REQUEST_SCHEMA = "row_id bigint, geohash string, day int, clock string"


def make_skewed_observations():
    """Generate observations for one skewed cell and twenty small ones, with many duplicate timestamps."""
    rng = random.Random(1)
    cells = ["heavy"] * 300 + [f"light{n}" for n in range(20) for _ in range(n + 1)]
    return [
        (n, cell, rng.randint(1, 4), str(rng.randrange(24)), rng.random())
        for n, cell in enumerate(cells)
    ]


def reference_history_features(requests):
    rows = [*make_skewed_observations(), *((*row, None) for row in requests)]
    rows.sort(key=lambda row: (row[2], int(row[3]), row[4] is None))
    series, train, score = {}, [], []
    for row_id, cell, _, _, demand in rows:
        history = series.setdefault(cell, [None] * 5)
        known = list(filter(None, history))
        window = filter(None, history[-3:])
        values = (
            history[-1],
            history[-5],
            max(window, default=None),
            sum(known) / len(known) if known else None,
        )
        (score if demand is None else train).append((row_id, *values))
        history.append(demand)
    medians = [median(filter(None, column)) for column in zip(*train, strict=True)]
    return [
        [
            fill if value is None else value
            for value, fill in zip(row, medians, strict=True)
        ]
        for row in score
    ]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.lanetide.minSliceRows", "1")
    session.conf.set("spark.lanetide.bucketBytes", "5000")
    return session


@pytest.fixture(scope="module")
def saved(session, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history") / "saved")
    observations = with_clock_parts(
        small_table(
            session, make_skewed_observations(), f"{REQUEST_SCHEMA}, demand double"
        )
    )
    save_step(session, SavedHistory.of(observations, HISTORY), path)
    return load_step(session, path)


@pytest.mark.parametrize("count", [0, 3, 400])
def test_request_history_and_medians_match_full_recompute(session, saved, count):
    rng = random.Random(count)
    cells = ["heavy", "unseen", *(f"light{n}" for n in range(0, 20, 2))]
    requests = [
        (n, cells[n % len(cells)], rng.randint(2, 5), str(rng.randrange(24)))
        for n in range(count)
    ]
    features_df = saved.describe(
        with_clock_parts(small_table(session, requests, REQUEST_SCHEMA))
    )
    assert_same_rows(
        features_df.select("row_id", *HISTORY.columns).collect(),
        reference_history_features(requests),
    )


def test_single_cell_batch_reads_one_bucket_and_recomputes_series_tail(session, saved):
    affected = saved.affected_by(
        with_clock_parts(
            small_table(session, [(0, "heavy", 3, "23:30")], REQUEST_SCHEMA)
        )
    )
    num_later_rows = sum(row[1:3] == ("heavy", 4) for row in make_skewed_observations())
    assert count_partitions_read(affected) == 1 < saved.buckets.count
    assert [row.geohash for row in affected.collect()] == ["heavy"] * (
        HISTORY.reach + num_later_rows
    )


def test_incremental_medians_are_exact_after_arbitrary_updates(session):
    rng = random.Random(2)
    tied = [rng.choice([0.0, 1.0, 2.0, None, nan]) for _ in range(200)]
    distinct = rng.sample(range(999), 200)
    changes = {
        "ties": (tied, rng.sample(tied, 120) + [2.0] * 80),
        "raised": (distinct, [value + 1000 * (value % 3 > 0) for value in distinct]),
        "lowered": (
            distinct,
            [-inf if value % 9 == 0 else value for value in distinct],
        ),
        "thinned": (distinct, [value if value > 900 else None for value in distinct]),
        "unchanged": (distinct, distinct),
        "emptied": (distinct, [None] * 200),
        "filled": ([None] * 200, distinct),
    }
    old_cols = [f"old_{name}" for name in changes]
    rows = zip(
        *(pair[version] for version in (0, 1) for pair in changes.values()), strict=True
    )
    df = small_table(
        session, rows, ", ".join(f"{name} double" for name in (*old_cols, *changes))
    )
    ranks = RankCounts.of(df.select(*old_cols).toDF(*changes), list(changes))
    updated = {
        name: [value for value in new if value not in (None, nan)]
        for name, (_, new) in changes.items()
    }
    assert ranks.medians(df, old_cols) == {
        name: median(values) if values else None for name, values in updated.items()
    }


def test_small_update_reads_only_the_median_bucket(spark, table, tmp_path, monkeypatch):
    save_step(
        spark,
        RankCounts.of(spark.range(20_001).toDF("new"), ["new"]),
        str(tmp_path / "ranks"),
    )
    partitions_read = []
    monkeypatch.setattr(
        rank_counts,
        "materialise",
        lambda df: partitions_read.append(count_partitions_read(df)) or df,
    )
    updates_df = table([(0, 10**6), (1, 10**6), (2, None)], "old long, new long")
    assert load_step(spark, str(tmp_path / "ranks")).medians(updates_df, ["old"]) == {
        "new": 10_002.5
    }
    assert (partitions_read, len(list(tmp_path.glob("ranks/*/_bucket=*")))) == ([1], 4)


def test_only_central_values_are_ranked_and_medians_stay_exact_outside_that_range(
    spark,
):
    df = spark.range(200_001).selectExpr(
        "id AS new", "if(id < 9, 1, double('inf')) AS endless"
    )
    ranks = RankCounts.of(df, ["new", "endless"])
    assert ranks.table.count() < 20_000
    for num_updated in (8000, 70_000):
        updates_df = df.filter(f"new < {num_updated}").selectExpr(
            "new AS old", "new + 1000000 AS new", "endless"
        )
        assert ranks.medians(updates_df, ["old", "endless"]) == {
            "new": 100_000 + num_updated,
            "endless": inf,
        }


def test_history_features_are_written_once_and_never_shuffled(
    session, stored_plans, tmp_path
):
    observations = with_clock_parts(
        small_table(
            session, make_skewed_observations(), f"{REQUEST_SCHEMA}, demand double"
        )
    )
    save_step(session, SavedHistory.of(observations, HISTORY), str(tmp_path / "saved"))
    plan_nodes = [
        node for node in stored_plans().split("\n\n") if "demand_lag_5" in node
    ]
    assert not [node for node in plan_nodes if ") Exchange" in node]
    assert len(list(tmp_path.glob("saved/table-*"))) == 2


@pytest.mark.parametrize(
    "middle", [(0.4, 0.9), (0.0, 0.01)], ids=["medians stay near", "medians move far"]
)
def test_requests_affecting_many_rows_get_exact_medians_without_old_value_columns(
    session, saved, stored_plans, monkeypatch, middle
):
    monkeypatch.setattr(saved_history, "CORRECTED_ROWS", 0)
    monkeypatch.setattr(
        RankCounts, "middle_ranges", lambda self: dict.fromkeys(self.columns, middle)
    )
    requests = [
        (n, ("heavy", "unseen", "light9")[n % 3], 1 + n % 4, str(n % 24))
        for n in range(60)
    ]
    features_df = saved.describe(
        with_clock_parts(small_table(session, requests, REQUEST_SCHEMA))
    )
    assert_same_rows(
        features_df.select("row_id", *HISTORY.columns).collect(),
        reference_history_features(requests),
    )
    assert "_former_" not in stored_plans()
