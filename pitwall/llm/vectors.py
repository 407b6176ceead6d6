"""What the embedding operators share: integer vectors, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """``vectors`` with each entry c of ``embedding`` as the integer floor(scale * c) + offset.

    Rows whose vector is NULL, empty, or holds a NULL, NaN or infinite entry are dropped.
    """
    # A NaN is larger than any number in Spark, so one comparison rules it out with the infinities.
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (vectors.filter((F.size("embedding") > 0) & usable)
            .withColumn("embedding", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)))


def matrix(batch: pa.RecordBatch, name: str = "embedding", most: int = 2**52) -> np.ndarray:
    """The vectors of a batch as rows of integers, none of them over ``most`` in size."""
    column = batch.column(batch.schema.get_field_index(name))
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
    if values.size and max(-int(values.min()), int(values.max())) > most:
        raise ValueError(f"a vector has an entry beyond {most} after scaling")
    return values.reshape(len(column), -1)


def total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The flat sum of ``part(batch)``, an array of one size, over all batches; ``kind`` is long or double.

    Tasks add up what they read, and Spark adds the sums of all tasks cell by cell.  So the
    driver receives one array, however many tasks there are; no rows give an empty one.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(batch) for batch in batches if batch.num_rows)
        if (held := next(parts, None)) is not None:
            for more in parts:
                held = held + more
            yield pa.record_batch({"cell": pa.array(np.arange(held.size)), "value": pa.array(held.ravel())})

    cells = rows.mapInArrow(added, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(cells.num_rows, "int64" if kind == "long" else "float64")
    sums[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return sums
