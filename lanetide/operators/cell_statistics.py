"""Group statistics for a panel that contains both training and scoring rows.

A lookup keyed by cell and time has nearly as many rows as the panel. Once it is too large to broadcast,
each such lookup costs one shuffle to build and another of the whole panel to join. Every such group lies
within one cell, so window functions can compute the statistics after a single shuffle by cell. Only the few
skewed cells that are too large for one task still need lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    count_if,
    expr,
    isnotnull,
    percentile,
    when,
    xxhash64,
)

from lanetide.functions.numeric import all_of
from lanetide.operators.groupings import (
    PARTIAL_AGGREGATES,
    QUARTILES,
    Grouping,
    get_output_columns,
)
from lanetide.operators.lookup import Lookup, get_broadcast_threshold
from lanetide.operators.ordering import OrderedGroups, ordered_groups
from lanetide.operators.panel import TRAIN, is_train, get_train_rows
from lanetide.operators.statistics import GroupStatistics
from lanetide.runtime import run_in_parallel, materialise_with_metrics

# Conservative size estimates for a lookup row and each of its per-fold arrays. They are only used to choose
# between windows and lookups; the decision to broadcast always uses the measured size.
BYTES_PER_GROUP = 144
BYTES_PER_FOLD_ARRAY = 72


def with_group_statistics(panel: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Compute group statistics from the panel's training rows and add them to all its rows."""
    window_groupings, lookup_groupings = split_groupings_by_lookup_size(
        panel, groupings
    )

    def add_window_statistics() -> DataFrame:
        if not window_groupings:
            return panel
        return with_cell_statistics(
            ordered_groups(panel, ["geohash"], ["row_id", "side"]),
            panel,
            window_groupings,
        )

    df, model = run_in_parallel(
        panel.sparkSession,
        [
            add_window_statistics,
            lambda: GroupStatistics(lookup_groupings).fit(get_train_rows(panel)),
        ],
    )
    return model.transform(df)


def split_groupings_by_lookup_size(
    panel: DataFrame,
    groupings: Sequence[Grouping],
    rows: int | None = None,
    cells: int | None = None,
) -> tuple[list[Grouping], list[Grouping]]:
    """Return the groupings to compute with windows, because their lookups are too large to broadcast, and the rest.

    Passing the panel's row and cell counts as `rows` and `cells`, if known, can avoid a scan.
    """
    threshold = get_broadcast_threshold(panel.sparkSession)
    num_fold_arrays = len(
        {
            part
            for grouping in groupings
            if grouping.out_of_fold
            for part in grouping.parts
        }
    )

    def can_broadcast(grouping: Grouping, num_groups: int) -> bool:
        return (
            num_groups
            * (
                BYTES_PER_GROUP
                + grouping.out_of_fold * num_fold_arrays * BYTES_PER_FOLD_ARRAY
            )
            <= threshold
        )

    candidates: list[Grouping] = []
    for grouping in groupings:
        self_contained = "peak_freq" not in grouping.measures and grouping.backoff in (
            None,
            *get_output_columns(candidates),
        )
        if "geohash" in grouping.keys and self_contained:
            candidates.append(grouping)
    rows = panel.count() if candidates and rows is None else rows
    if all(
        can_broadcast(grouping, cells if cells and len(grouping.keys) == 1 else rows)
        for grouping in candidates
    ):
        return [], list(groupings)

    cardinalities = (
        get_train_rows(panel)
        .agg(*(approx_count_distinct(xxhash64(*g.keys)) for g in candidates))
        .first()
    )
    window_groupings = [
        g
        for g, num_groups in zip(candidates, cardinalities, strict=True)
        if not can_broadcast(g, num_groups)
    ]
    for grouping in reversed(candidates):
        if any(finer.backoff in grouping.columns for finer in window_groupings):
            window_groupings.append(grouping)
    return [g for g in groupings if g in window_groupings], [
        g for g in groupings if g not in window_groupings
    ]


def with_cell_statistics(
    cells: OrderedGroups, panel: DataFrame, groupings: Sequence[Grouping]
) -> DataFrame:
    """Add statistics for groupings whose keys include the cell. `cells` is `panel` partitioned by geohash."""
    if not groupings:
        return cells.rows
    step = GroupStatistics(groupings)
    jobs = [
        partial(with_cell_parts, cells, panel, step),
        get_train_rows(panel).agg(step.overall()).first,
    ]
    (df, lookups), (global_stats,) = run_in_parallel(panel.sparkSession, jobs)
    return step.model(lookups, global_stats).with_measures(df)


def with_cell_parts(
    cells: OrderedGroups, panel: DataFrame, step: GroupStatistics
) -> tuple[DataFrame, list[Lookup]]:
    """Return the rows with the step's partial aggregates added, and the lookups for skewed cells.

    Partial aggregates do not depend on the global statistics.
    """
    if not step.groupings:
        return cells.rows, []
    required_cols = {"row_id", step.target, step.fold_column}.union(
        *(grouping.keys for grouping in step.groupings)
    )
    skewed_df = (
        get_train_rows(panel)
        .filter(cells.is_heavy)
        .select(*(name for name in panel.columns if name in required_cols))
    )
    skewed_df, metrics = materialise_with_metrics(skewed_df, {"rows": count("*")})
    lookups = step.lookups(skewed_df, metrics["rows"])

    non_skewed = cells.transform(lambda rows: rows.filter(~cells.is_heavy))
    # Reverse order puts each key set after the finer-grained one whose sort it can reuse.
    for keys in sorted(
        {tuple(grouping.keys) for grouping in step.groupings}, reverse=True
    ):
        step_for_keys = replace(
            step,
            groupings=[
                grouping for grouping in step.groupings if tuple(grouping.keys) == keys
            ],
        )
        subkeys = [key for key in keys if key not in cells.keys]
        non_skewed = non_skewed.within(
            subkeys,
            partial(_window_aggregates, step_for_keys, expr(step.view_of(panel))),
        )
    return (
        non_skewed.rows.unionByName(
            step.with_parts(cells.rows.filter(cells.is_heavy), lookups)
        ),
        lookups,
    )


def _window_aggregates(
    step: GroupStatistics, own_view: Column, group: WindowSpec
) -> dict[str, Column]:
    """Build window expressions equivalent to the lookup values for each row's group and fold view."""

    def aggregate_over_window(part: str, view: str) -> Column:
        if part == "rows":
            return count_if(is_train()).over(group)
        train_value_sql = f"if(side = '{TRAIN}', {view}, NULL)"
        if part in QUARTILES:
            quartiles = percentile(
                expr(train_value_sql), list(QUARTILES.values())
            ).over(group)
            return quartiles[list(QUARTILES).index(part)]
        return expr(PARTIAL_AGGREGATES[part].format(train_value_sql)).over(group)

    columns = {}
    for grouping in step.groupings:
        has_keys = all_of(map(isnotnull, grouping.keys))
        for part, name in grouping.parts.items():
            by_view = [
                aggregate_over_window(part, view)
                for view in step.views(grouping.out_of_fold)
            ]
            columns[name] = when(
                has_keys,
                array(*by_view)[own_view] if grouping.out_of_fold else by_view[0],
            )
    return columns
