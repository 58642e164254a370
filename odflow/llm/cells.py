"""Held rows and the rows that ask about them, brought together in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def in_cells(held: DataFrame, asking: DataFrame, by: list[str]) -> DataFrame:
    """Both tables' rows, cell by cell, the held rows of a cell first.

    ``by`` names the columns that make up a cell. Only the held rows need to fit into a task.
    """
    return (
        held.selectExpr("false AS asks", "*")
        .unionByName(asking.selectExpr("true AS asks", "*"))
        .repartition(*by)
        .sortWithinPartitions(*by, "asks")
    )


def answered(
    by: list[str], hold: Callable[[pa.Table], object], answer: Callable[[object, pa.Table], pa.RecordBatch]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function for rows from ``in_cells``: ``hold`` prepares a cell's held rows once, and
    ``answer`` gets them with each batch of rows that ask. Cells without held rows give nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, ready = None, [], None
        for batch in batches:
            keys = [batch[name].to_numpy(zero_copy_only=False) for name in [*by, "asks"]]
            changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if start == end:
                    continue
                rows = pa.Table.from_batches([batch.slice(start, end - start)])
                *of, asks = (k[start] for k in keys)
                if of != cell:
                    cell, parts, ready = of, [], None
                if not asks:
                    parts.append(rows)
                elif parts or ready is not None:
                    if ready is None:
                        ready, parts = hold(pa.concat_tables(parts)), []
                    yield answer(ready, rows)

    return run
