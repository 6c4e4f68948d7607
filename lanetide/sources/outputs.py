"""Versioned output directory for job results and reports."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lanetide import storage
from lanetide.errors import DataCheckError
from lanetide.functions.numeric import clip, nan_to_null
from lanetide.operators.audits import (
    UNIT_RANGE,
    audit_coverage,
    require_no_failure,
    value_violations,
)
from lanetide.operators.panel import TARGET
from lanetide.operators.reshape import unpivot_columns
from lanetide.runtime import run_in_parallel, materialise, make_scratch_path
from lanetide.sources.csv_files import has_line_breaks, read_csv, write_csv
from lanetide.sources.schemas import FILLED_TEMPLATE, SUBMISSION, CsvLayout

# A DataFrame, or a callable that runs the Spark actions needed to build one.
Report = DataFrame | Callable[[], DataFrame]

_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class VersionedOutput:
    """Writes each result to `<root>/<name>/v0001`, incrementing the version on each rerun.

    A version is published only after it is fully written and validated, so a failed run never corrupts
    an existing result. Previous versions are then archived as `_v0001` and so on, which readers
    ignore. Set `csv_parts=1` to write each CSV result as a single file.
    """

    spark: SparkSession
    root: str
    csv_parts: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> VersionedOutput:
        """Create an output in shared scratch storage, for callers that only need the returned DataFrames."""
        return cls(spark, make_scratch_path(spark, "output"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return bool(self._published(name))

    def current(self, name: str) -> str:
        """Return the directory of the latest published version."""
        if not (published_dirs := self._published(name)):
            raise FileNotFoundError(f"{self.folder(name)} holds no finished result")
        return published_dirs[-1]

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a new version directory and publish it as `current` if the context exits without an error."""
        previous_versions = self._versions(name)
        path = self._version_folder(name, max(previous_versions, default=0) + 1)
        yield path
        storage.create_marker(self.spark, f"{path}/{_PUBLISHED}")
        for version in previous_versions:
            storage.rename(
                self.spark,
                self._version_folder(name, version),
                self._version_folder(name, version, "_v"),
            )

    def table(self, name: str, report: Report) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df = report() if callable(report) else report
        with self.replacing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, reports: Mapping[str, Report]) -> dict[str, DataFrame]:
        """Write multiple Parquet tables concurrently."""
        written_dfs = run_in_parallel(
            self.spark, [partial(self.table, *item) for item in reports.items()]
        )
        return dict(zip(reports, written_dfs, strict=True))

    def csv(
        self, name: str, df: DataFrame, layout: CsvLayout, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write CSV sorted by `row_id` and return a DataFrame backed by the written files."""
        with self.replacing(name) as path:
            write_csv(df, path, layout, split_by, self.csv_parts)
        return read_csv(self.spark, path, layout, split_by)

    def verified_csv(self, name: str, df: DataFrame, layout: CsvLayout) -> None:
        """Write CSV, then read it back to validate the header, row count and non-null target count."""
        with self.replacing(name) as path:
            write_csv(df, path, layout, parts=self.csv_parts)
            written_df = read_csv(
                self.spark,
                path,
                layout,
                multiline=has_line_breaks(df.select(*layout.names)),
            )
            # Count every column, because the reader skips header and value checks for pruned columns.
            counts = [count(column) for column in ("*", TARGET, *layout.names)]
            expected, actual = (
                row[:2]
                for row in run_in_parallel(
                    self.spark, [data.agg(*counts).first for data in (df, written_df)]
                )
            )
            if expected != actual:
                raise DataCheckError(
                    f"{path} should hold {expected} rows and values, but holds {actual}"
                )

    def submission(
        self,
        predictions: DataFrame,
        requests: DataFrame,
        bounds: tuple[float, float] = UNIT_RANGE,
    ) -> DataFrame:
        """Validate that every request has exactly one finite `demand` within `bounds`, then write `submission`."""
        predictions = materialise(predictions.select(*SUBMISSION.names))
        audit_results = audit_coverage(
            predictions, requests, ["row_id"], value_violations(col(TARGET), bounds)
        )
        require_no_failure(audit_results, "the submission")
        self.verified_csv("submission", predictions, SUBMISSION)
        return predictions

    def model_submissions(
        self,
        predictions: DataFrame,
        model_cols: Mapping[str, str],
        bounds: tuple[float, float] = UNIT_RANGE,
    ) -> DataFrame:
        """Write `fallbacks` with one clipped submission per `model=<name>` partition. Failed predictions are empty."""
        clipped_cols = {
            model: clip(nan_to_null(col(column)), *bounds)
            for model, column in model_cols.items()
        }
        long_df = unpivot_columns(
            predictions, clipped_cols, "model", TARGET, keep=["row_id"]
        )
        return self.csv("fallbacks", long_df, SUBMISSION, split_by=["model"]).select(
            "model", *SUBMISSION.names
        )

    def filled_template(self, template: DataFrame, forecasts: DataFrame) -> DataFrame:
        """Left join the `demand` forecasts to the template on `row_id` and write the result as `submission`."""
        filled_df = materialise(
            template.drop(TARGET).join(
                forecasts.select("row_id", TARGET), "row_id", "left"
            )
        )
        self.verified_csv("submission", filled_df, FILLED_TEMPLATE)
        return filled_df

    def _published(self, name: str) -> list[str]:
        version_dirs = (
            self._version_folder(name, version) for version in self._versions(name)
        )
        return [
            path
            for path in version_dirs
            if storage.exists(self.spark, f"{path}/{_PUBLISHED}")
        ]

    def _versions(self, name: str) -> list[int]:
        entries = storage.list_names(self.spark, self.folder(name))
        return sorted(
            int(entry[1:]) for entry in entries if re.fullmatch(r"v[0-9]+", entry)
        )

    def _version_folder(self, name: str, version: int, prefix: str = "v") -> str:
        return f"{self.folder(name)}/{prefix}{version:04d}"
