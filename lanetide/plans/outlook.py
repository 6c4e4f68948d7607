"""Next-day outlook: a ranked forecast for every known cell and 15-minute interval. No request file is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lanetide.functions.numeric import clip
from lanetide.models.boosting import TrainingSet, TreeSettings
from lanetide.operators.audits import (
    UNIT_RANGE,
    audit_coverage,
    require_no_failure,
    value_violations,
)
from lanetide.operators.cleaning import MedianImputer
from lanetide.operators.panel import SERIES_ORDER, TARGET, TRAIN, with_series_order
from lanetide.operators.ranking import with_group_row_number
from lanetide.operators.temporal import with_clock_cycles, with_clock_parts
from lanetide.plans.single_model import BASIC_TREES, COMPACT_INPUTS
from lanetide.runtime import materialise_columns, materialise_with_metrics
from lanetide.sources.outputs import VersionedOutput

QUARTER_HOURS = 96
OUTLOOK_KEY = ("geohash", "day", "time_block")
ROAD_COLUMNS = ("road_type", "lanes", "large_vehicles", "landmarks")


def publish_outlook(
    observations: DataFrame,
    output: VersionedOutput,
    settings: TreeSettings = BASIC_TREES,
) -> DataFrame:
    """Write and return `outlook`: the compact model's predicted `demand` for `next_day_requests`, clipped to [0, 1].

    `place` is the cell's 1-based rank within each 15-minute interval, by descending demand and then geohash. Nothing is
    written unless every cell has a finite value for every interval. Empty `observations` produce an empty outlook.
    """
    requests = next_day_requests(observations)
    if requests.isEmpty():
        predictions = requests.withColumn(TARGET, lit(0.0))
    else:
        imputer = MedianImputer(["temperature"]).fit(observations)
        train, score = (
            imputer.transform(with_clock_cycles(with_clock_parts(df)))
            for df in (observations, requests)
        )
        predictions = (
            TrainingSet.prepare(train, COMPACT_INPUTS)
            .fit(settings)
            .predict(score, TARGET)
        )
    clipped_demand = clip(col(TARGET), *UNIT_RANGE).alias(TARGET)
    outlook = materialise_columns(
        predictions.select(*OUTLOOK_KEY, *ROAD_COLUMNS, clipped_demand)
    )
    require_no_failure(
        audit_coverage(outlook, requests, OUTLOOK_KEY, value_violations(col(TARGET))),
        "the outlook",
    )
    ranked_df = with_group_row_number(
        outlook.withColumn("_quiet", -col(TARGET)),
        ["time_block"],
        ["_quiet", "geohash"],
    )
    return output.table(
        "outlook", ranked_df.select(*outlook.columns, (col("place") + 1).alias("place"))
    )


def next_day_requests(observations: DataFrame) -> DataFrame:
    """Generate one request per cell at the start of each `time_block` on the day after the last observed day.

    `ROAD_COLUMNS` take the cell's latest non-null values. Weather and temperature are null.
    """
    ordered_df = with_series_order(
        with_clock_parts(observations).withColumn("side", lit(TRAIN))
    )
    latest_values = (
        max_by(name, when(isnotnull(name), struct(*SERIES_ORDER))).alias(name)
        for name in ROAD_COLUMNS
    )
    latest_df = ordered_df.groupBy("geohash").agg(
        F.max("day").alias("day"), *latest_values
    )
    cells_df, metrics = materialise_with_metrics(latest_df, {"last_day": F.max("day")})
    # Repartition first: Spark sizes tasks by their input, and each row here explodes into 96.
    num_partitions = int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    time_blocks = explode(sequence(lit(0), lit(QUARTER_HOURS - 1)))
    return (
        cells_df.repartition(num_partitions, "geohash")
        .withColumn("time_block", time_blocks)
        .withColumns(
            {
                "day": lit(metrics["last_day"]).cast("int") + 1,
                "clock": expr("concat(time_block DIV 4, ':', time_block % 4 * 15)"),
                "temperature": lit(None).cast("double"),
                "weather": lit(None).cast("string"),
            }
        )
    )
