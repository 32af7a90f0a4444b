"""Packing documents into token sequences with little padding.

Each task reads its documents once and keeps a fixed number of open windows
of ``length`` tokens.  Whole windows of a long document are sequences at once;
what is left of it goes into the open window that it fills best.  If it fits
in none, the fullest window is closed and a new one opened.  Windows still
open when a task ends are dealt to a second pass, which lays them end to end
and cuts at sequence ends, so at most one sequence per task of that pass stays
short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.encoding import encoder
from carestar.llm.tables import saved, text_or_empty

OPEN_WINDOWS = 64
WIDTH = 4  # bytes of an id
FIELDS = ["start", "ids", "doc_tokens", "sequence_id", "offset"]
ROWS_PER_BATCH = 2048
TOKENS_PER_BATCH = 1_000_000


class Windows:
    """A fixed number of open windows; pieces go where they leave the least room."""

    def __init__(self, length: int, most: int):
        self._length, self._most = length, most
        self._open: list[tuple[int, list]] = []  # tokens so far, pieces

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece into a window; the pieces of the window that had to close, if one had."""
        fits = [k for k, (used, _) in enumerate(self._open) if used + size <= self._length]
        closed = None
        if fits:
            k = max(fits, key=lambda k: self._open[k][0])
            used, pieces = self._open.pop(k)
        else:
            used, pieces = 0, []
            if len(self._open) == self._most:
                closed = self._open.pop(max(range(self._most), key=lambda k: self._open[k][0]))[1]
        pieces.append((*piece, used))
        if used + size == self._length:
            return pieces  # full; closes nothing else, as it fitted
        self._open.append((used + size, pieces))
        return closed

    def rest(self) -> Iterator[list]:
        yield from (pieces for _, pieces in self._open)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, open_windows: int = OPEN_WINDOWS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens; one row per piece.

    Returns the id column, ``start`` (ids of the document before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the whole
    document with ``end_id``), ``sequence_id`` and ``offset`` (the piece's
    place in its sequence; pieces follow without gaps from 0).  Every id of
    every row lies in exactly one piece; a NULL or empty text is the one id
    ``end_id``.  Rows that repeat, also with equal or NULL ids, are packed
    each.  An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {kind.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"

    def batch_of(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        kinds = [ids, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["id", *FIELDS])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(tokenizer_file), end_id.to_bytes(WIDTH, "little")
        windows, out, size = Windows(length, open_windows), [], 0
        sequence, id_type = TaskContext.get().partitionId() << 32, None

        def close(pieces: list, finished: bool) -> None:
            nonlocal sequence
            out.extend((document, start, ids, total, sequence, at, finished) for document, start, ids, total, at in pieces)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            batch = batch_of([r[:-1] for r in out], id_type)
            out.clear()
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(columns[-1], pa.bool_())], ["id", *FIELDS, "finished"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for document, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py()) + end
                total, whole = len(ids) // WIDTH, len(ids) // WIDTH // length * length
                for start in range(0, whole, length):
                    close([(document, start, ids[start * WIDTH:(start + length) * WIDTH], total, 0)], True)
                if whole < total:
                    closed = windows.place((document, whole, ids[whole * WIDTH:], total), total - whole)
                    if closed:
                        close(closed, True)
                size += total
                if len(out) >= ROWS_PER_BATCH or size > TOKENS_PER_BATCH and out:
                    size = 0
                    yield flush()
            batch = text = None  # else two batches of texts are in memory while the next one is read
        for pieces in windows.rest():
            close(pieces, False)
        if out:
            yield flush()

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence, used = (1 << 62) + (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            out = []
            for document, start, ids, total in zip(*(batch.column(c).to_pylist() for c in ("id", *FIELDS[:3])), strict=True):
                while ids:
                    cut = (length - used) * WIDTH
                    out.append((document, start, ids[:cut], total, sequence, used))
                    used, start, ids = used + len(out[-1][2]) // WIDTH, start + length - used, ids[cut:]
                    if used == length:
                        sequence, used = sequence + 1, 0
            if out:
                yield batch_of(out, batch.schema.field("id").type)

    packed = saved(rows.mapInArrow(first, f"{schema}, finished boolean"), "packed")
    left = (packed.where(~F.col("finished")).drop("finished").repartition("sequence_id")
            .sortWithinPartitions("sequence_id", "offset"))
    return (packed.where("finished").drop("finished").unionByName(left.mapInArrow(second, schema))
            .withColumnRenamed("id", id_col))
