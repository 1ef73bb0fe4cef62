"""Dealing rows that must meet by key into tasks of bounded size, and packing texts into rows of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import text_slices


def meeting_blocks(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """``rows`` with ``bundle``, ``low``, ``high`` and ``own``: each two rows of one key meet in one group of these.

    Rows of a small key go to one group, shared by many keys.  A key with more than
    ``block_rows`` rows is split into blocks by a hash of ``member``, and its rows are
    repeated once per block, so that blocks ``low`` and ``high`` meet in a group of
    their own; ``own`` is the row's block.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    bundles = rows.count() // block_rows + 1
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            *rows.columns,
            "own",
            F.when(blocks == 1, F.pmod(F.xxhash64(key), F.lit(bundles))).otherwise(F.xxhash64(key)).alias("bundle"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (blocks > 1).alias("split"),
        )
    )


GROUP = ["bundle", "low", "high", "split"]


def packed_texts(docs: DataFrame, row_bytes: int) -> DataFrame:
    """``part, texts``: rows of ``docs``, with their ``text``, compressed into one binary value of about ``row_bytes``.

    ``part`` numbers the values.  The rows of one come from one partition and are ordered
    by ``doc_id``, nulls first.  ``unpacked_texts`` gives them back.  The values are
    checkpointed, so they stay the same however often they are read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for whole in batches:
            for batch in text_slices(whole, whole.num_rows, row_bytes):
                batch = batch.take(pc.sort_indices(batch["doc_id"], null_placement="at_start"))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.RecordBatch.from_pydict({"part": [part], "texts": [sink.getvalue().to_pybytes()]})
                part += 1

    return docs.mapInArrow(pack, "part long, texts binary").checkpoint()


def unpacked_texts(texts: bytes) -> pa.Table:
    """The rows of one packed value."""
    return pa.ipc.open_stream(texts).read_all()
