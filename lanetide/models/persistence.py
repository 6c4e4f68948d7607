"""Save and load fitted steps, including complete forecasters.

Settings and learned constants are written to a JSON manifest, lookup tables to Parquet, and regressors to
MLlib's native format. Large tables are partitioned so that scoring a batch reads only the partitions it needs.
The manifest is written last, so its presence marks a complete save.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import fields, is_dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanetide import storage
from lanetide.models.boosting import Forecaster
from lanetide.models.inputs import Encoder, Inputs
from lanetide.models.ridge import RidgeStackModel
from lanetide.operators.buckets import BUCKET_COLUMN, Buckets
from lanetide.operators.cleaning import Fill, Rescale
from lanetide.operators.encoding import Codes
from lanetide.operators.groupings import Grouping
from lanetide.operators.history import History
from lanetide.operators.lookup import Lookup
from lanetide.operators.rank_counts import RankCounts
from lanetide.operators.saved_history import SavedHistory
from lanetide.operators.statistics import GroupStatistics, GroupStatisticsModel
from lanetide.runtime import run_in_parallel

_SERIALISABLE_CLASSES = (
    Buckets,
    Codes,
    Encoder,
    Fill,
    Forecaster,
    Grouping,
    GroupStatistics,
    GroupStatisticsModel,
    History,
    Inputs,
    Lookup,
    RankCounts,
    Rescale,
    RidgeStackModel,
    SavedHistory,
)
_CLASSES_BY_NAME = {cls.__name__: cls for cls in _SERIALISABLE_CLASSES}


def save_step(spark: SparkSession, step: Model | Mapping[str, Any], path: str) -> None:
    """Save a fitted step, a `PipelineModel` of them, or a mapping of steps, tables and values to a new folder."""
    pending_writes: list[Callable[[], None]] = []
    written_tables: list[tuple[DataFrame, dict]] = []
    folder_ids = count()

    def defer_write(kind: str, write_fn: Callable[[str], None]) -> dict:
        folder = f"{kind}-{next(folder_ids)}"
        pending_writes.append(partial(write_fn, f"{path}/{folder}"))
        return {"kind": kind, "folder": folder}

    def write_and_reload(df: DataFrame) -> DataFrame:
        entry = serialise(df)
        pending_writes.pop()()
        written_tables.append(
            (spark.read.schema(df.schema).parquet(f"{path}/{entry['folder']}"), entry)
        )
        return written_tables[-1][0]

    def serialise(value: Any) -> Any:
        for df, entry in written_tables:
            if value is df:
                return entry
        value = (
            value.stored(write_and_reload) if isinstance(value, SavedHistory) else value
        )
        value = value.in_buckets() if isinstance(value, Lookup) else value
        if is_dataclass(value):
            if not isinstance(value, _SERIALISABLE_CLASSES):
                raise TypeError(f"cannot save a {type(value).__name__}")
            return {
                "kind": type(value).__name__,
                "fields": {
                    field.name: serialise(getattr(value, field.name))
                    for field in fields(value)
                },
            }
        if isinstance(value, DataFrame):
            writer = (
                value.write.partitionBy(BUCKET_COLUMN)
                if BUCKET_COLUMN in value.columns
                else value.write
            )
            return defer_write("table", writer.parquet) | {
                "schema": value.schema.jsonValue()
            }
        if isinstance(value, PipelineModel):
            return {"kind": "stages", "stages": serialise(value.stages)}
        if isinstance(value, Model):
            return defer_write("mllib", PipelineModel([value]).save)
        if isinstance(value, Mapping):
            return {"kind": "mapping", "items": serialise(list(value.items()))}
        return (
            [serialise(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        )

    manifest = json.dumps(serialise(step))
    run_in_parallel(spark, pending_writes)
    storage.write_bytes(spark, f"{path}/manifest.json", manifest.encode())


def load_step(spark: SparkSession, path: str) -> Any:
    """Load an object saved by `save_step`. Its lookup tables are read lazily from `path` on each use."""

    def deserialise(entry: Any) -> Any:
        match entry:
            case {"kind": "table", "folder": folder, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{path}/{folder}"
                )
            case {"kind": "mllib", "folder": folder}:
                return PipelineModel.load(f"{path}/{folder}").stages[0]
            case {"kind": "stages", "stages": stages}:
                return PipelineModel(deserialise(stages))
            case {"kind": "mapping", "items": items}:
                return dict(deserialise(items))
            case {"kind": class_name, "fields": values}:
                return _CLASSES_BY_NAME[class_name](
                    **{name: deserialise(value) for name, value in values.items()}
                )
            case list():
                return [deserialise(item) for item in entry]
        return entry

    return deserialise(json.loads(storage.read_bytes(spark, f"{path}/manifest.json")))
