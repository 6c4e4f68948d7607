import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from lanetide import cli
from lanetide.errors import DataCheckError
from lanetide.models.boosting import Forecaster, TreeSettings
from lanetide.plans.outlook import next_day_requests, publish_outlook
from lanetide.sources import schemas
from lanetide.sources.csv_files import write_csv
from lanetide.sources.tables import TABLES
from tests import planted

ROWS = [
    (0, "a", 2, "9:00", 0.1, "Local", 1, "Allowed", None, 20.0, "Sunny"),
    (1, "a", 2, "soon", 0.2, " highway", None, None, None, None, None),
    (2, "a", 2, "23:45", 0.3, "Primary", 2, None, None, None, None),
    (3, "a", 2, "23:45", 0.3, None, 3, None, None, None, None),
    (4, "a", 1, "23:59", 0.3, "Local", 4, "Not Allowed", None, None, None),
    (5, "NO CELL", 5, "1", 0.4, None, None, None, "Yes", None, None),
]


def test_next_day_requests_use_latest_road_attributes_per_cell(table):
    requests = (
        next_day_requests(table(ROWS, TABLES["road_obs"]))
        .toPandas()
        .sort_values("time_block")
    )
    roads = requests.drop(
        columns=["time_block", "clock", "temperature", "weather"]
    ).drop_duplicates()
    assert sorted(roads.replace({np.nan: None}).values.tolist()) == [
        ["NO CELL", 6, None, None, None, "Yes"],
        ["a", 6, " highway", 3, "Allowed", None],
    ]
    assert list(requests.clock[requests.geohash == "a"]) == [
        f"{h}:{m}" for h in range(24) for m in (0, 15, 30, 45)
    ]


def test_cli_publishes_ranked_outlook_that_recovers_synthetic_signal(
    table, output, tmp_path
):
    write_csv(
        table(planted.generate_observations(), TABLES["road_obs"]),
        str(tmp_path / "train"),
        schemas.OBSERVATIONS,
    )
    cli.main(
        [
            "outlook",
            "--train",
            str(tmp_path / "train"),
            "--output",
            output.root,
            "--rounds",
            "2",
        ]
    )
    outlook = pd.read_parquet(output.current("outlook"))
    ranked = outlook.sort_values(
        ["time_block", "demand", "geohash"], ascending=[True, False, True]
    )
    assert (
        list(ranked.place) == list(range(1, len(planted.BASE_DEMAND_BY_CELL) + 1)) * 96
    )
    assert outlook.demand.corr(outlook.geohash.map(planted.BASE_DEMAND_BY_CELL)) > 0.6
    hourly_demand = outlook.groupby(outlook.time_block // 4).demand.mean()
    assert hourly_demand[8] > hourly_demand[3]


def test_outlook_is_not_written_when_a_prediction_is_nan(table, output, monkeypatch):
    prediction_with_nan = expr("if(time_block = 7, double('nan'), 0.5)")
    monkeypatch.setattr(
        Forecaster,
        "predict",
        lambda self, rows, name: rows.withColumn(name, prediction_with_nan),
    )
    with pytest.raises(DataCheckError, match="the outlook"):
        publish_outlook(table(ROWS, TABLES["road_obs"]), output, TreeSettings(rounds=1))
    assert not output.has("outlook")


def test_outlook_is_empty_without_observations(table, output):
    outlook = publish_outlook(table([], TABLES["road_obs"]), output)
    assert (outlook.count(), outlook.dtypes[-2:]) == (
        0,
        [("demand", "double"), ("place", "bigint")],
    )
