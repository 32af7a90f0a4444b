"""Work that follows the order of a key's rows, for keys of any number of rows.

Rows are dealt to tasks by ranges of key and order, so that a key with many
rows spans several tasks.  Each task does its part; what a key's parts leave
is then put together from one small row per task or one block per megabyte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from carestar.llm.tables import saved

BLOCK_CHARS = 1 << 20


def running(rows: DataFrame, key: str, order: list[str], values: list[str],
            combine: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Replace the long columns ``values`` by their running totals over each key's rows in ``order``.

    ``combine`` joins the total of earlier rows with that of later ones.  It
    must be associative: ``combine(combine(a, b), c) == combine(a, combine(b, c))``.
    """
    columns = rows.columns

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, row, at, total = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            totals = []
            for k, one in zip(batch.column(key).to_pylist(), zip(*(batch.column(v).to_pylist() for v in values), strict=True), strict=True):
                total = combine(total, one) if total is not None and k == at else one
                at = k
                totals.append(total)
            yield _with_values(batch, values, totals, {"_part": pa.array([part] * len(batch), pa.int32()),
                                                       "_row": pa.array(range(row, row + len(batch)), pa.int64())}).select([*columns, "_part", "_row"])
            row += len(batch)

    dealt = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    schema = StructType([*rows.schema, StructField("_part", IntegerType()), StructField("_row", LongType())])
    parts = saved(dealt.mapInArrow(within, schema), "running-parts")
    # One row per task: the key it began with, the key it ended with and that key's total.
    edges = parts.groupBy("_part").agg(F.min_by(key, "_row").alias("first"), F.max_by(F.struct(F.col(key).alias("key"), *values), "_row").alias("last"))
    carried, at, total = {}, None, None
    for edge in edges.orderBy("_part").collect():
        last, here = edge["last"]["key"], tuple(edge["last"][v] for v in values)
        if total is not None and edge["first"] == at:
            carried[edge["_part"]] = (at, total)
        total = combine(total, here) if total is not None and edge["first"] == at == last else here
        at = last
    if not carried:
        return parts.drop("_part", "_row")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for part, k, *one in zip(*(batch.column(c).to_pylist() for c in ("_part", key, *values)), strict=True):
                before = carried.get(part)
                totals.append(combine(before[1], tuple(one)) if before and before[0] == k else one)
            yield _with_values(batch, values, totals, {}).select(columns)

    return parts.mapInArrow(whole, rows.schema)


def _with_values(batch: pa.RecordBatch, values: list[str], rows: list[tuple], others: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | others
    columns |= {v: pa.array([row[k] for row in rows], pa.int64()) for k, v in enumerate(values)}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def folded(rows: DataFrame, key: list[str], order: list[str], value: str, fold: Callable[[Iterator[str]], tuple], results: str) -> DataFrame:
    """What ``fold`` makes of each key's texts in ``order``: the key and the columns ``results``, a schema.

    A key whose rows lie inside one task is folded there.  Only the rest is
    shuffled, in blocks; ``fold`` reads them as one stream, as a sequential
    function must, but no more than a block is held at once.
    """
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in key)
    made = StructType.fromDDL(results)
    names = [*key, *made.fieldNames()]

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, group, first, at = TaskContext.get().partitionId(), 0, [], True, None
        size, out = 0, []

        def end(done: bool) -> None:
            """Fold the waiting texts if they are a whole key, else pass them on as a block."""
            nonlocal block, group, size
            if done:
                out.append((*at, part, None, None, *fold(iter(group))))
            else:
                out.append((*at, part, block, group, *[None] * len(made)))
                block += 1
            group, size = [], 0

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in key), strict=True)
            for k, text in zip(keys, batch.column(value).to_pylist(), strict=True):
                if k != at:
                    if at is not None:
                        end(not first)
                        first = False
                    at = k
                elif size > BLOCK_CHARS:
                    end(False)
                    first = True  # a key with a block is put together from blocks only
                group.append(text)
                size += len(text)
            if out:
                yield _batch(out, schema)
                out.clear()
        if at is not None:
            end(False)
            yield _batch(out, schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((k, texts) for batch in batches
                  for k, texts in zip(zip(*(batch.column(c).to_pylist() for c in key), strict=True), batch.column("_texts"), strict=True))
        for k, group in groupby(blocks, lambda b: b[0]):
            yield _batch([(*k, *fold(text for _, texts in group for text in texts.as_py()))], final)

    spark_schema = StructType.fromDDL(f"{kinds}, _part int, _block long, _texts array<string>, {results}")
    schema = to_arrow_schema(spark_schema)
    final = pa.schema([schema.field(n) for n in names])
    dealt = rows.select(*key, *order, value).repartitionByRange(*key, *order).sortWithinPartitions(*key, *order)
    parts = saved(dealt.mapInArrow(within, spark_schema), "folded-parts")
    blocks = parts.where("_texts is not null").repartition(*key).sortWithinPartitions(*key, "_part", "_block")
    return parts.where("_texts is null").select(*names).unionByName(blocks.mapInArrow(joined, f"{kinds}, {results}"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
