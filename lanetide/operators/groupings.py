"""Specifications of the grouped target statistics that `GroupStatistics` computes.

A grouping is in-sample by default, so a training row's own target counts towards its statistics.
This target leakage inflates cross-validation scores. With `out_of_fold`, statistics for a row with a
fold use only the other folds, and those for a row without one use all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

# Weight of the global mean, in rows, when target encoding blends it with a group's mean.
SMOOTHING = 10

# Intermediate statistics stored per group: SQL aggregates of the target, and its quartiles.
PARTIAL_AGGREGATES = {
    "sum": "sum({})",
    "cnt": "count({})",
    "std": "stddev_samp({})",
    "rows": "count(*)",
}
QUARTILES = {"q25": 0.25, "q75": 0.75}

# SQL template for each measure over the intermediate statistics, which are null for unseen groups.
MEASURES = {
    "mean": "coalesce(try_divide({sum}, {cnt}), {backoff})",
    "std": "coalesce({std}, 0)",
    "cnt": "coalesce({cnt}, 0)",
    "q25": "coalesce({q25}, {overall})",
    "q75": "coalesce({q75}, {overall})",
    "target_enc": "coalesce(try_divide({sum} + {smoothing} * {prior}, {cnt} + {smoothing}), {prior})",
    "freq": "coalesce(try_divide({rows}, {train_rows}), 0)",
    "peak_freq": "coalesce(try_divide({rows}, {peak_rows}), 0)",
}


@dataclass(frozen=True)
class Grouping:
    """Target statistics grouped by `keys`, output as `<name>_<measure>` columns.

    ==========  ===========================================  ==================================
    measure     meaning                                      for an empty group or a null key
    ==========  ===========================================  ==================================
    mean        mean                                         `backoff` column, or global mean
    std         sample standard deviation, 0 for one row     0
    cnt         number of non-null target values             0
    q25, q75    exact quartiles                              global mean
    target_enc  mean, smoothed towards the global mean       global mean
    freq        fraction of all training rows                0
    peak_freq   row count relative to the largest group      0
    ==========  ===========================================  ==================================
    """

    name: str
    keys: Sequence[str]
    measures: Sequence[str] = ("mean",)
    backoff: str | None = None
    out_of_fold: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.measures) - set(MEASURES):
            raise ValueError(
                f"unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
            )

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{measure}" for measure in self.measures]

    @property
    def parts(self) -> dict[str, str]:
        """Mapping from each required intermediate statistic to its lookup column."""
        templates = " ".join(MEASURES[measure] for measure in self.measures)
        return {
            stat: f"_{self.name}_{stat}"
            for stat in (*PARTIAL_AGGREGATES, *QUARTILES)
            if f"{{{stat}}}" in templates
        }

    @property
    def has_quartiles(self) -> bool:
        return not QUARTILES.keys().isdisjoint(self.measures)

    def only(self, *measures: str) -> Grouping:
        return replace(self, measures=measures)


HOUR = Grouping("hour_global", ("hour",))
DAY = Grouping("day_global", ("day",))
TIME_GROUPINGS = (HOUR, DAY, Grouping("block_global", ("time_block",)))
CELL = Grouping("gh", ("geohash",))
CELL_HOUR = Grouping(
    "gh_hour", ("geohash", "hour"), ("mean", "std", "cnt", "q25", "q75")
)
CELL_DAY = Grouping("gh_day", ("geohash", "day"), ("mean", "std"))
CELL_DAY_HOUR = Grouping(
    "gh_day_hour", ("geohash", "day", "hour"), ("mean", "cnt"), backoff="gh_hour_mean"
)
PREFIX_GROUPINGS = tuple(
    Grouping(f"{geo_col}_{time_col}", (geo_col, time_col))
    for geo_col in ("geo_prefix3", "geo_prefix4")
    for time_col in ("hour", "day")
)
CONTEXT_GROUPINGS = (
    Grouping("roadtype_hour", ("road_type", "hour")),
    Grouping("weather_hour", ("weather", "hour")),
)


def get_output_columns(groupings: Sequence[Grouping]) -> list[str]:
    return [column for grouping in groupings for column in grouping.columns]


def out_of_fold(groupings: Sequence[Grouping]) -> list[Grouping]:
    return [replace(grouping, out_of_fold=True) for grouping in groupings]
