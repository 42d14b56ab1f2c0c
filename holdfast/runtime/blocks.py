"""Block-wise NumPy processing for statistics that need matrix products or multiple passes.

Tasks process one block at a time and return partial sums whose size depends on the column count, not the row count.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame

BLOCK_ROWS = 10_000

# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 32


def select_as_doubles(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"double({expression}) AS c{index}"
            for index, expression in enumerate(expressions)
        )
    )


def iter_matrix_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    """Rechunk Arrow batches into (columns, rows) matrices of at most `block_rows` records, with nulls as NaN."""
    remainder: list[np.ndarray] = []
    for batch in batches:
        combined = np.hstack(
            [
                *remainder,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        blocks = np.hsplit(combined, range(block_rows, combined.shape[1], block_rows))
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def map_blocks(
    df: DataFrame,
    expressions: Sequence[str],
    block_fn: Callable[[np.ndarray], Any],
    block_rows: int = BLOCK_ROWS,
) -> RDD:
    """Evaluate `expressions` and apply `block_fn` to each block of the resulting values."""

    def map_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in iter_matrix_blocks(batches, block_rows):
            yield pa.record_batch({"block": [pickle.dumps(block_fn(matrix))]})

    serialized_df = select_as_doubles(df, expressions).mapInArrow(
        map_and_serialize, "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row[0]))


def tree_merge(
    partials: RDD, zero_value: Any, merge_fn: Callable[[Any, Any], Any]
) -> Any:
    """Merge partial results with `treeAggregate`, using a depth that keeps each step within `FAN_IN`."""
    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), FAN_IN))
    return partials.treeAggregate(zero_value, merge_fn, merge_fn, depth)


def add_each(left: Sequence, right: Sequence) -> list:
    return [a + b for a, b in zip(left, right, strict=True)]


def broadcast_with_code(sc: SparkContext, value: object) -> Broadcast:
    """Broadcast a fixed-size object to the executors, together with its class definitions."""
    return sc.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles as the wrapped object. A plain broadcast would need the package installed on the executors."""

    def __init__(self, wrapped: object):
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
