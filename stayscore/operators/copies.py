"""Deduplicate rows by key. Every strategy reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame in which rows with the same key are identical.

    Grouping by all columns uses a hash aggregation, whereas taking the first string per key would require a sort.
    All columns are shuffled, so select only the key and the required columns first.
    """
    return df.distinct()


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the highest ``order_by`` values for each key. Nulls sort lowest."""
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*fields)).alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null, numeric ``key``, regardless of how late duplicates arrive.

    Spark's stateful deduplication has no map-side step, so a client that resends one row in a loop would overload a
    single task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
