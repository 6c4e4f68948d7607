"""Per-group target statistics, fitted on training data and joined to any DataFrame."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id

from lanetide.errors import DataCheckError
from lanetide.functions.numeric import EPSILON, sql_double
from lanetide.operators.base import FittedStep, Step
from lanetide.operators.groupings import (
    MEASURES,
    PARTIAL_AGGREGATES,
    QUARTILES,
    SMOOTHING,
    Grouping,
)
from lanetide.operators.lookup import (
    SUPPORT,
    Lookup,
    join_lookups,
    lookup_stats_aggregates,
    support_aggregate,
)
from lanetide.operators.ordering import ordered_groups, running_count
from lanetide.operators.panel import TARGET
from lanetide.operators.quantiles import ranked_quantile
from lanetide.operators.splits import FOLDS
from lanetide.runtime import run_in_parallel, materialise

RELATIVE_DEMAND = ("gh_hour_vs_global", "gh_day_vs_global")


@dataclass(eq=False)
class GroupStatistics(Step):
    """Fits one lookup table per grouping. A `backoff` must come from an earlier entry in `groupings`.

    Folds are numbered from 0 to `folds - 1` in `fold_column`. An out-of-fold lookup still has one row
    per group: each partial aggregate is an array with one entry per excluded fold, plus a final entry
    computed over all rows.
    """

    groupings: Sequence[Grouping]
    target: str = TARGET
    fold_column: str = "fold"
    folds: int = FOLDS
    smoothing: float = SMOOTHING

    def views(self, out_of_fold: bool) -> list[str]:
        """Return SQL for the target with each fold masked in turn (if `out_of_fold`), then for the unmasked target."""
        target = f"double(`{self.target}`)"
        masked_targets = [
            f"if(`{self.fold_column}` != {fold}, {target}, NULL)"
            for fold in range(self.folds)
        ]
        return [*masked_targets, target] if out_of_fold else [target]

    def view_of(self, df: DataFrame) -> str:
        """Return SQL for each row's index into `views`. Rows without a fold use the last entry."""
        return (
            f"coalesce(`{self.fold_column}`, {self.folds})"
            if self.fold_column in df.columns
            else str(self.folds)
        )

    def overall(self, is_train: str = "true") -> Column:
        """Return the global aggregate that `model` needs. It can be added to any pass over all training rows."""
        out_of_fold = any(grouping.out_of_fold for grouping in self.groupings)
        is_invalid_fold = (
            f"`{self.fold_column}` NOT BETWEEN 0 AND {self.folds - 1}"
            if out_of_fold
            else "false"
        )
        means = ", ".join(
            f"avg(if({is_train}, {expr}, NULL))" for expr in self.views(out_of_fold)
        )
        counts = f"count_if({is_train}) AS rows, count_if({is_train} AND {is_invalid_fold}) AS strays"
        return F.expr(f"struct({counts}, array({means}) AS means)")

    def lookups(self, train: DataFrame, row_count: int | None = None) -> list[Lookup]:
        """Build one lookup per grouping. `train` must contain complete groups; `row_count` is its size, if known."""
        tasks = [
            partial(self._lookups, train, groupings, row_count)
            for groupings in self._passes()
        ]
        lookups_by_name = ChainMap(*run_in_parallel(train.sparkSession, tasks))
        return [lookups_by_name[grouping.name] for grouping in self.groupings]

    def with_parts(self, df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
        """Join the lookups to add the partial aggregate columns for each row's group and fold."""
        columns = [f"`{name}`" for name in df.columns]
        for grouping in self.groupings:
            fold_subscript = f"[{self.view_of(df)}]" if grouping.out_of_fold else ""
            columns += [
                f"`{name}`{fold_subscript} AS `{name}`"
                for name in grouping.parts.values()
            ]
        return join_lookups(df, lookups).selectExpr(*columns)

    def model(
        self, lookups: Sequence[Lookup], global_stats: Row
    ) -> GroupStatisticsModel:
        if global_stats.strays:
            raise DataCheckError(
                f"{global_stats.strays} rows have a {self.fold_column} outside 0 to {self.folds - 1}"
            )
        return GroupStatisticsModel(
            self, lookups, global_stats.means, global_stats.rows
        )

    def _fit(self, train: DataFrame) -> GroupStatisticsModel:
        if not self.groupings:
            return GroupStatisticsModel(self, [], [], 0)
        tasks = [
            partial(self.lookups, train),
            lambda: train.agg(self.overall()).first()[0],
        ]
        return self.model(*run_in_parallel(train.sparkSession, tasks))

    def _passes(self) -> list[list[Grouping]]:
        """Batch groupings that can share an aggregation. Quartile groupings rank by their own keys, so run alone."""
        batchable = [
            grouping for grouping in self.groupings if not grouping.has_quartiles
        ]
        batches = (
            [grouping for grouping in batchable if grouping.out_of_fold == out_of_fold]
            for out_of_fold in (False, True)
        )
        return [
            *filter(None, batches),
            *([grouping] for grouping in self.groupings if grouping.has_quartiles),
        ]

    def _lookups(
        self, df: DataFrame, groupings: Sequence[Grouping], row_count: int | None
    ) -> dict[str, Lookup]:
        """Build the lookups for one batch, keyed by grouping name, with a single GROUPING SETS aggregation."""
        key_sets = list(
            dict.fromkeys(tuple(sorted(grouping.keys)) for grouping in groupings)
        )
        keys = sorted(set().union(*key_sets))
        df, aggregates = self._part_aggregates(df, groupings, row_count)
        aggregated_df = df.groupingSets(key_sets, *keys).agg(
            grouping_id().alias("_set"), support_aggregate(), *aggregates
        )
        # Keys outside a row's grouping set are null and have their bit set in `_set`. Other nulls come from the data.
        null_key_count = " + ".join(f"int(`{key}` IS NULL)" for key in keys)
        valid_df = materialise(aggregated_df).filter(
            f"{null_key_count} = bit_count(_set)"
        )
        stats_by_set = {
            row[0]: row[1:]
            for row in valid_df.groupBy("_set")
            .agg(*lookup_stats_aggregates(valid_df))
            .collect()
        }

        lookups = {}
        for grouping in groupings:
            set_id = sum(
                1 << bit
                for bit, key in enumerate(reversed(keys))
                if key not in grouping.keys
            )
            value_columns = [
                f"_{agg_name} AS `{name}`" for agg_name, name in grouping.parts.items()
            ]
            key_columns = [f"`{key}`" for key in grouping.keys]
            lookup_df = valid_df.filter(f"_set = {set_id}").selectExpr(
                *key_columns, *value_columns, SUPPORT
            )
            lookups[grouping.name] = Lookup.of_stored(
                lookup_df, grouping.keys, stats_by_set.get(set_id, (0, 0, 0, 0))
            )
        return lookups

    def _part_aggregates(
        self, df: DataFrame, groupings: Sequence[Grouping], row_count: int | None
    ) -> tuple[DataFrame, list[Column]]:
        """Return `df`, ranked within groups if quartiles are needed, and a `_<name>` column per partial aggregate."""
        first_grouping = groupings[0]
        target_exprs = {
            f"view{index}": expr
            for index, expr in enumerate(self.views(first_grouping.out_of_fold))
        }
        if first_grouping.has_quartiles:
            ranks = {
                name: running_count(F.expr(expr)) for name, expr in target_exprs.items()
            }
            df = (
                ordered_groups(
                    df, first_grouping.keys, [self.target, "row_id"], row_count
                )
                .accumulate(ranks)
                .rows
            )

        def build_aggregate_sql(agg_name: str, view: str) -> str:
            if agg_name in QUARTILES:
                return ranked_quantile(
                    target_exprs[view],
                    f"{view}_before",
                    f"{view}_total",
                    QUARTILES[agg_name],
                )
            return PARTIAL_AGGREGATES[agg_name].format(target_exprs[view])

        aggregates = []
        for agg_name in dict.fromkeys(
            agg_name for grouping in groupings for agg_name in grouping.parts
        ):
            agg_sql = ", ".join(
                build_aggregate_sql(agg_name, view) for view in target_exprs
            )
            aggregates.append(
                F.expr(
                    f"array({agg_sql})" if first_grouping.out_of_fold else agg_sql
                ).alias(f"_{agg_name}")
            )
        return df, aggregates


@dataclass(eq=False)
class GroupStatisticsModel(FittedStep):
    """Joins fitted group statistics to a DataFrame without dropping or duplicating rows."""

    step: GroupStatistics
    lookups: Sequence[Lookup]
    overall_means: Sequence[float | None]
    train_rows: int

    def for_rows(self, df: DataFrame) -> GroupStatisticsModel:
        pruned_lookups = run_in_parallel(
            df.sparkSession, [partial(lookup.for_rows, df) for lookup in self.lookups]
        )
        return replace(self, lookups=pruned_lookups)

    def with_measures(self, df: DataFrame) -> DataFrame:
        """Replace the partial aggregates, already resolved to each row's group and fold, with the final measures."""
        partial_agg_columns = {
            name for grouping in self.step.groupings for name in grouping.parts.values()
        }
        columns = {
            name: f"`{name}`" for name in df.columns if name not in partial_agg_columns
        }
        for grouping, lookup in zip(self.step.groupings, self.lookups, strict=True):
            template_args = self._constants(grouping, lookup, self.step.view_of(df))
            template_args["backoff"] = (
                columns[grouping.backoff]
                if grouping.backoff
                else template_args["overall"]
            )
            template_args |= {
                agg_name: f"`{name}`" for agg_name, name in grouping.parts.items()
            }
            for name, measure in zip(grouping.columns, grouping.measures, strict=True):
                columns[name] = MEASURES[measure].format(**template_args)
        return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in columns.items()))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.with_measures(self.step.with_parts(df, self.lookups))

    def _constants(
        self, grouping: Grouping, lookup: Lookup, fold_index_sql: str
    ) -> dict[str, object]:
        means = [sql_double(mean) for mean in self.overall_means]
        return {
            "overall": (
                f"array({', '.join(means)})[{fold_index_sql}]"
                if grouping.out_of_fold
                else means[-1]
            ),
            "prior": means[-1],
            "smoothing": sql_double(self.step.smoothing),
            "train_rows": self.train_rows,
            "peak_rows": lookup.peak_support,
        }


def with_relative_demand(df: DataFrame) -> DataFrame:
    """Add the ratio of cell to global mean demand, by hour and by day. `df` must already contain those means."""
    return df.withColumns(
        {
            f"gh_{grain}_vs_global": col(f"gh_{grain}_mean")
            / (col(f"{grain}_global_mean") + EPSILON)
            for grain in ("hour", "day")
        }
    )
