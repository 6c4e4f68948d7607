"""Hash partitioning for Parquet tables, so that a batch reads only the partitions containing its keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BUCKET_COLUMN = "_bucket"
BUCKET_BYTES_SETTING = "spark.lanetide.bucketBytes"
BUCKET_BYTES = 32 * 1024 * 1024
# Caps the partition directories per table, and therefore the bucket IDs collected to the driver per batch.
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class Buckets:
    """Hashes rows into `count` buckets by the SQL expressions `by`.

    Equal numbers hash to the same bucket regardless of their type's width.
    """

    by: Sequence[str]
    count: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, by: Sequence[str], size_bytes: int
    ) -> Buckets:
        num_buckets = math.ceil(
            size_bytes / int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
        )
        return cls(tuple(by), min(max(num_buckets, 1), MAX_BUCKETS))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID as `BUCKET_COLUMN`."""
        key_hash = xxhash64(*(expr(key_expr).cast("string") for key_expr in self.by))
        return df.withColumn(BUCKET_COLUMN, pmod(key_hash, lit(self.count)).cast("int"))

    def arrange(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Add bucket IDs to materialised rows and sort them for a write partitioned by `BUCKET_COLUMN`.

        A skewed bucket is split across several tasks.
        """
        return self.mark(df).orderBy(BUCKET_COLUMN, *sort_cols)

    def touched_by(self, df: DataFrame) -> list[int]:
        return sorted(
            row[BUCKET_COLUMN]
            for row in self.mark(df).select(BUCKET_COLUMN).distinct().collect()
        )

    def narrow(self, bucketed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Filter `bucketed_df` to the buckets `batch_df` hashes to. The literal IN list enables partition pruning."""
        bucket_ids = ", ".join(map(str, self.touched_by(batch_df)))
        return bucketed_df.filter(f"{BUCKET_COLUMN} IN ({bucket_ids or 'NULL'})").drop(
            BUCKET_COLUMN
        )
