"""Token ids as Arrow stream files of equal-length sequences.

A corpus becomes one long row of token ids in document order, cut into
sequences of ``length`` ids.  Each task writes one file of its own range of
documents in Arrow's streaming format; every record batch holds

- ``tokens``: fixed-size list of ids (16 bits where the vocabulary allows),
- ``mask``: fixed-size list of booleans, false where the last sequence of a
  file is padded,
- ``documents``, ``begins``: the ids of the documents that begin in the
  sequence, and where.

Fixed-size lists keep all ids of a batch in one buffer, so a reader that maps
the file gets any sequence as a view, without copying or decoding.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.encoding import encoder
from carestar.llm.tables import saved, text_or_empty
from carestar.plans.warehouse import new_run_folder

SEQUENCES_PER_BATCH = 256
FILES_SCHEMA = "part int, path string, n_tokens long"


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(pa.int64())), ("begins", pa.list_(pa.int32()))])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, vocabulary: int):
        self._schema = file_schema(length, vocabulary)
        self._kind = self._schema.field("tokens").type.value_type.to_pandas_dtype()
        self._out = pa.ipc.new_stream(sink, self._schema)
        self._length, self._full = length, length * SEQUENCES_PER_BATCH
        self._waiting: list[np.ndarray] = []
        self._begins: list[tuple[int, int]] = []  # document and its place in what waits
        self._size = self.n_tokens = 0

    def add(self, document: int, ids: np.ndarray) -> None:
        self._begins.append((document, self._size))
        self._waiting.append(ids.astype(self._kind))
        self._size += len(ids)
        self.n_tokens += len(ids)
        if self._size >= self._full:
            self._write(self._size // self._full * self._full)

    def _write(self, size: int) -> None:
        row = np.concatenate(self._waiting)
        now, later = row[:size], row[size:]
        here = [b for b in self._begins if b[1] < size]
        self._begins = [(d, at - size) for d, at in self._begins[len(here):]]
        self._waiting, self._size = [later], len(later)
        for k in range(0, size, self._full):
            self._batch(now[k:k + self._full], [(d, at - k) for d, at in here if k <= at < k + self._full])

    def _batch(self, ids: np.ndarray, begins: list[tuple[int, int]]) -> None:
        n = -(-len(ids) // self._length)
        room = n * self._length
        mask = np.arange(room) < len(ids)
        tokens = np.concatenate([ids, np.zeros(room - len(ids), ids.dtype)])
        at = np.array([b for _, b in begins], np.int64)
        lists = pa.array(np.searchsorted(at, np.arange(n + 1) * self._length), pa.int32())
        self._out.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(lists, pa.array([d for d, _ in begins], pa.int64())),
            pa.ListArray.from_arrays(lists, pa.array(at % self._length, pa.int32()))], schema=self._schema))

    def close(self) -> None:
        if self._size:
            whole = self._size // self._full * self._full
            if whole:
                self._write(whole)
            if self._size:
                self._batch(np.concatenate(self._waiting), self._begins)
        self._out.close()


def open_sequences(path: str) -> pa.RecordBatchReader:
    """Record batches of one token file; a local or mounted file is mapped, not read."""
    store, name = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_stream(pa.memory_map(name) if local else store.open_input_file(name))


def documents_in(path: str) -> Iterator[tuple[int, int, int, int]]:
    """Each document of a token file in order: id, start in the file, number of ids, crc32 of its ids.

    The crc32 covers the ids as little-endian unsigned 32-bit integers.  Holds
    one record batch at a time, however long a document is.
    """
    document, begun, crc, seen = None, 0, 0, 0
    for batch in open_sequences(path):
        length = batch.schema.field("tokens").type.list_size
        n = batch.column("mask").flatten().true_count
        ids = batch.column("tokens").flatten().to_numpy()[:n].astype("<u4")
        rows = np.repeat(np.arange(len(batch)), batch.column("begins").value_lengths().to_numpy())
        begins = rows * length + batch.column("begins").flatten().to_numpy()
        names = batch.column("documents").flatten().to_pylist()
        edges = [0, *begins.tolist(), n]
        for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            if k:
                if begun or seen + a:
                    yield document, begun, seen + a - begun, crc
                document, begun, crc = names[k - 1], seen + a, 0
            crc = zlib.crc32(ids[a:b], crc)
        seen += n
    if seen:
        yield document, begun, seen - begun, crc


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048,
                      folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as token files in ascending id order; one row per file, in order.

    Whole texts are encoded without added special tokens and ``end_id``
    follows each document; a NULL or empty text is that one id.  Documents are
    dealt to tasks by ranges of ids, so the files in order hold the corpus in
    order; equal ids are ordered by text, and rows with a NULL id come first.
    ``folder`` (a fresh one under the shared work root by default) must be
    reachable from every executor.  A task writes under a name of its own and
    renames the finished file, so a retried task leaves one whole file.
    Returns ``part``, ``path`` and ``n_tokens``; an empty table writes nothing.
    """
    root = folder or new_run_folder(docs.sparkSession, "tokens")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, out, part = encoder(tokenizer_file), None, TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(root)
        end = np.array([end_id], "<u4")
        final, partial = f"{base}/part-{part:06d}.arrows", f"{base}/.part-{part:06d}-{uuid.uuid4().hex}"
        for batch in batches:
            for document, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    sink = store.open_output_stream(partial)
                    out = SequenceWriter(sink, length, encode.vocabulary)
                out.add(document, np.concatenate([np.frombuffer(encode(text.as_py()), "<u4"), end]))
        if out is not None:
            out.close()
            sink.close()
            store.move(partial, final)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{root}/part-{part:06d}.arrows"],
                                              "n_tokens": pa.array([out.n_tokens], pa.int64())})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(written, FILES_SCHEMA), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Documents of token files, read back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``files`` is the table that ``write_token_files`` returns; ``start`` counts
    the ids of all documents before this one, over all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                found = list(documents_in(path))
                columns = list(zip(*found, strict=True))
                columns[1] = [before + at for at in columns[1]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row per file, so a running total in one task is fine.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
