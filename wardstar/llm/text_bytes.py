"""UTF-8 bytes of a column of texts as one numpy array, without a Python object per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
USUAL_BATCH, TEXT_BATCH = "10000", "1000"  # rows


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, and the n + 1 offsets that cut them into the n texts. A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``most_bytes``; a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def use_text_batches(spark: SparkSession) -> None:
    """Let Spark hand over at most TEXT_BATCH rows to Python at once, since whole texts are large. A session that
    sets its own number keeps it."""
    if spark.conf.get(BATCH_SETTING) == USUAL_BATCH:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH)
