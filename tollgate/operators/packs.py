"""Small topic records joined into few large ones.

Protobuf messages written one after the other read as one message with the
repeated fields of all, so payloads are joined as bytes and decode as one request.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = ["timestamp", "partition", "offset"]


def number_packs(records: DataFrame, max_bytes: int) -> DataFrame:
    """Adds ``pack_no``: records of one tenant and signal fill packs of up to ``max_bytes`` in topic order.

    A longer record stands alone.  ``records`` has tenant, signal, PLACE and ``size``
    but no payload: where a pack ends depends on all records before it, so each
    tenant and signal is one fold, over a few bytes a record.
    """
    schema = T.StructType([*records.schema.fields, T.StructField("pack_no", T.IntegerType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, pack, held, begun = None, 0, 0, False
        for batch in batches:
            keys = list(zip(batch.column("tenant").to_pylist(), batch.column("signal").to_pylist()))
            ends = np.concatenate([[0], np.cumsum(batch.column("size").to_numpy())])
            numbers = np.zeros(len(keys), np.int32)
            borders = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for at, stop in zip([0, *borders], [*borders, len(keys)] if keys else []):
                if keys[at] != current:
                    current, pack, held, begun = keys[at], 0, 0, False
                while at < stop:
                    # The first record that the current pack has no room for.
                    full = int(np.searchsorted(ends[at + 1 : stop + 1], ends[at] + max_bytes - held, "right")) + at
                    if full == at and not begun:
                        full = at + 1
                    numbers[at:full] = pack
                    held, begun = held + int(ends[full] - ends[at]), True
                    if full < stop:
                        pack, held, begun = pack + 1, 0, False
                    at = full
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names=schema.names)

    order = ["tenant", "signal", *PLACE]
    return records.repartition("tenant", "signal").sortWithinPartitions(*order).mapInArrow(fold, schema)


def join_payloads(packed: DataFrame) -> DataFrame:
    """One row per pack from records with ``pack_no``, ``payload`` and ``n_events``."""
    return packed.groupBy("tenant", "signal", "pack_no").agg(
        F.expr(f"listagg(payload) within group (order by {', '.join(PLACE)})").alias("value"),
        F.count("*").alias("n_records"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
