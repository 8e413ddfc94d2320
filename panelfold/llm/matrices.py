"""Sums of large arrays over all tasks, added up in a tree of groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64
CHUNK = 1 << 15
_SCHEMA = "part long, chunk long, total binary"


def summed(
    df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray], dtype: type = np.float64
) -> np.ndarray:
    """The sum of the one-dimensional arrays that ``make`` returns for the partitions of ``df``.

    Every partition's array has the same length, which bounds what the
    driver receives; no task adds up more than ``FAN_IN`` pieces of
    ``CHUNK`` numbers.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = make(batches).astype(dtype)
        part = TaskContext.get().partitionId()
        for chunk, start in enumerate(range(0, len(values), CHUNK)):
            row = {"part": [part], "chunk": [chunk], "total": [values[start : start + CHUNK].tobytes()]}
            yield pa.record_batch(row, schema=pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("total", pa.binary())]))

    def added(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v, dtype) for v in _in_order(rows)], axis=0, dtype=dtype)
        return pa.table({"part": [key[1].as_py()], "chunk": [key[0].as_py()], "total": pa.array([total.tobytes()], pa.binary())})

    tree = df.mapInArrow(parts, _SCHEMA)
    left = df.rdd.getNumPartitions()
    while True:
        left = -(-left // FAN_IN)
        group = F.floor(F.col("part") / FAN_IN) if left > 1 else F.lit(0).cast("long")
        tree = tree.groupBy("chunk", group.alias("_group")).applyInArrow(added, _SCHEMA)
        if left <= 1:
            break
    rows = sorted(tree.select("chunk", "total").collect())
    return np.concatenate([np.frombuffer(row["total"], dtype) for row in rows]) if rows else np.zeros(0, dtype)


def _in_order(rows: pa.Table) -> list[bytes]:
    # Sums of floats depend on their order.
    return rows.sort_by("part")["total"].to_pylist()
