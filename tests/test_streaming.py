"""Test each streaming job with late data and a batch replayed after a crash before Spark's checkpoint commit."""

from functools import partial
from pathlib import Path
from statistics import fmean, stdev

import pytest
from lanetide.operators.history import History, rolling
from lanetide.runtime import small_table
from lanetide.sources.tables import TABLES
from lanetide.streaming.deliveries import DeliveryLoader
from lanetide.streaming.history import RecentHistory
from lanetide.streaming.scoring import MeanScorer
from lanetide.streaming.statistics import CellHourStatistics
from tests.awkward_tables import VALID_LINE_TEMPLATE
from tests.comparing import assert_same_rows

OBSERVATION_SCHEMA = (
    "row_id bigint, geohash string, day int, clock string, demand double"
)
INITIAL_ROWS = [
    (0, "a", 1, "7:00", 0.1),
    (1, "a", 2, "7:30", 0.4),
    (2, "a", 2, "9:00", 0.5),
    (3, "quiet", 1, "7", 0.9),
]
LATE_ROWS = [
    (4, "a", 2, "7:15", 0.3),
    (5, "a", 1, "7:00", 0.2),
    (6, "a", 2, "25:00", 0.6),
    (7, "new", 1, "8:00", 0.7),
]


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(session):
    return partial(small_table, session)


@pytest.fixture
def run_with_crash(session, table, tmp_path):
    def run(make_job, schema, initial_rows, late_rows):
        input_path = str(tmp_path / "arrivals")
        root = str(tmp_path / "job")
        table(initial_rows, schema).write.parquet(input_path)
        make_job(root).catch_up(session.readStream.schema(schema).parquet(input_path))
        for commit_file in Path(root, "progress", "commits").iterdir():
            commit_file.unlink()
        table(late_rows, schema).write.mode("append").parquet(input_path)
        restarted_job = make_job(root)
        query = restarted_job.start(
            session.readStream.schema(schema).parquet(input_path)
        )
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1]
        return restarted_job

    return run


def test_cell_hour_statistics(session, run_with_crash):
    job = run_with_crash(
        lambda root: CellHourStatistics(session, root),
        OBSERVATION_SCHEMA,
        INITIAL_ROWS,
        LATE_ROWS,
    )
    busy_hour_demands = [0.1, 0.2, 0.3, 0.4]
    assert_same_rows(
        job.read().collect(),
        [
            ("a", 7, 4, fmean(busy_hour_demands), stdev(busy_hour_demands)),
            ("a", 9, 1, 0.5, 0.0),
            ("quiet", 7, 1, 0.9, 0.0),
            ("new", 8, 1, 0.7, 0.0),
        ],
    )


def test_recent_history(session, run_with_crash):
    history_spec = History(
        (1, 4), (*rolling("mean", 3), *rolling("std", 3)), expanding=True
    )
    job = run_with_crash(
        lambda root: RecentHistory(session, root, history_spec),
        OBSERVATION_SCHEMA,
        INITIAL_ROWS,
        LATE_ROWS,
    )
    assert_same_rows(
        job.read().collect(),
        [
            ("a", 6, 6, 0.6, 0.3, 0.5, 0.1, 0.35),
            ("quiet", 1, 3, 0.9, None, 0.9, 0.0, 0.9),
            ("new", 1, 7, 0.7, None, 0.7, 0.0, 0.7),
        ],
    )


def test_delivery_loader(session, run_with_crash):
    def make_csv_lines(*numbered_lines):
        return [
            (line_id, "file.csv", "train", line_id, text)
            for line_id, text in numbered_lines
        ]

    updated_template = VALID_LINE_TEMPLATE.replace("0.25", "0.75")
    # The truncated lines are deliberately malformed and should be quarantined.
    initial_rows = make_csv_lines(
        (5, VALID_LINE_TEMPLATE.format(1)),
        (6, VALID_LINE_TEMPLATE.format(2)),
        (7, "1,cut"),
    )
    late_rows = make_csv_lines(
        (4, updated_template.format(1)), (8, updated_template.format(2)), (9, "2,cut")
    )
    job = run_with_crash(
        lambda root: DeliveryLoader(session, root),
        TABLES["obs_csv_lines"],
        initial_rows,
        late_rows,
    )
    assert_same_rows(
        job.read().select("row_id", "demand").collect(), [(1, 0.25), (2, 0.75)]
    )
    assert_same_rows(
        job.quarantine.read().select("line_no", "reason").collect(),
        [(7, "field_count"), (9, "field_count")],
    )


def test_mean_scorer(session, table, run_with_crash):
    initial_rows = [(0, "a", 1, "7:45"), (1, "a", 9, "7:45")]
    late_rows = [(2, "a", 1, "?"), (3, "unseen", 1, "7:00")]
    observations = table(INITIAL_ROWS, OBSERVATION_SCHEMA)
    job = run_with_crash(
        lambda root: MeanScorer(session, root, observations),
        "row_id bigint, geohash string, day int, clock string",
        initial_rows,
        late_rows,
    )
    assert_same_rows(
        job.read().collect(),
        [
            (0, 0.1, "cell_day_hour"),
            (1, 0.25, "cell_hour"),
            (2, 0.475, "global"),
            (3, 0.475, "global"),
        ],
    )
