"""Aggregate a DataFrame into a fixed-size count table for hashed models."""

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from msgflow.llm.tasks import Batches, map_partitions

MAX_CELLS = 1 << 26

_STRIPE_SIZE = 1 << 14
_STRIPES_PER_BATCH = 32

Increments = Iterable[tuple[np.ndarray, np.ndarray | int]]


def count_cells(
    df: DataFrame, size: int, get_increments: Callable[[Batches], Increments]
) -> np.ndarray:
    """Sum the (cells, amounts) increments from all partitions into a float32 array of ``size`` cells.

    Each task builds a local count table and emits its nonzero cells. The partial tables are summed
    exactly by stripe, so the driver collects only one table regardless of the number of tasks.
    """
    if size > MAX_CELLS:
        raise ValueError(
            f"a table of {size} cells is too large to share; {MAX_CELLS} is the limit"
        )

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros((-(-size // _STRIPE_SIZE), _STRIPE_SIZE), np.int64)
        for cells, amounts in get_increments(batches):
            np.add.at(table.ravel(), cells, amounts)
        nonempty_stripes = table.any(axis=1).nonzero()[0]
        for start in range(0, len(nonempty_stripes), _STRIPES_PER_BATCH):
            stripes = nonempty_stripes[start : start + _STRIPES_PER_BATCH]
            cells = [table[stripe].nonzero()[0].astype(np.uint16) for stripe in stripes]
            yield pa.record_batch(
                {
                    "stripe": stripes,
                    "cells": [stripe_cells.tobytes() for stripe_cells in cells],
                    "counts": [table[index].tobytes() for index in zip(stripes, cells)],
                }
            )

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(_STRIPE_SIZE, np.int64))
        for batch in batches:
            for stripe, cells, counts in zip(*batch.columns):
                cells = np.frombuffer(cells.as_py(), np.uint16)
                totals[stripe.as_py()][cells] += np.frombuffer(counts.as_py(), np.int64)
        for stripe, counts in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [counts.astype("f4").tobytes()]}
            )

    partial_df = map_partitions(
        df, count_partition, "stripe long, cells binary, counts binary"
    )
    totals_df = map_partitions(
        partial_df.repartition("stripe"), merge_counts, "stripe long, counts binary"
    )
    table = np.zeros((-(-size // _STRIPE_SIZE), _STRIPE_SIZE), np.float32)
    for stripe, counts in zip(*totals_df.toArrow().columns):
        table[stripe.as_py()] = np.frombuffer(counts.as_py(), np.float32)
    return table.ravel()[:size]
