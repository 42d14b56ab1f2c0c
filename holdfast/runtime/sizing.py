"""Partition sizing by row count, for jobs that group by high-cardinality keys."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000

_PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)
_AQE_COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def tasks_sized_for(rows: DataFrame, scale: int = 1) -> Iterator[None]:
    """Run scans and shuffles in this context with at least one partition per `ROWS_PER_TASK` input rows.

    Spark sizes partitions by compressed bytes, but narrow rows take far more memory in a hash table or a sort.
    Unlike a repartition, this leaves the query plan unchanged, so skewed keys still get map-side aggregation.
    The config changes are session-wide and are restored on exit. Small inputs leave the config untouched.
    `scale` multiplies the number of rows per task.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(rows.count() / (scale * ROWS_PER_TASK))
    if n_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_PARTITION_COUNT_KEYS, _AQE_COALESCE_KEY)
    }
    try:
        for key in _PARTITION_COUNT_KEYS:
            spark.conf.set(key, max(n_tasks, int(original_conf[key] or 0)))
        spark.conf.set(_AQE_COALESCE_KEY, False)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
