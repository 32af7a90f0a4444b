"""Token counts, token files and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from carestar.llm.encoding import TextEncoder, encoded
from carestar.llm.packing import pack
from carestar.llm.token_counts import TokenCounter, count_tokens
from carestar.llm.token_files import open_sequences, read_documents, write_token_files

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "e", " ", "  ", "\n", "\t", "the", "É", "ﬁ", "中", "😀", "<s>", "<|endoftext|>", "'LL", "ing", "1", "\u0301", "\x00", "...", ","]


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(5)
    some = ["".join(dice.choice(PARTS) for _ in range(dice.randint(0, 30))) for _ in range(400)]
    return [*some, "", None, "the cat sat. " * 3000, "x" * 20000, some[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 7 % 1009, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)


def ids_by_doc(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    return {r["doc_id"]: encoded(tokenizer, r["text"] or "") + (2).to_bytes(4, "little") for r in docs.collect()}


def test_counts_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = count_tokens(docs, PIECES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(model.encode(texts[r["doc_id"]]))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len(texts[r["doc_id"]].encode()), n > 4096)


def test_remembered_words_do_not_change_counts(monkeypatch, texts):
    import carestar.llm.token_counts as module

    whole = [TokenCounter(PIECES)(t or "") for t in texts]
    monkeypatch.setattr(module, "REMEMBERED_WORDS", 10)
    count = TokenCounter(PIECES)
    assert [count(t or "") for t in texts] == whole


def test_encoder_equals_the_library(texts):
    encode = TextEncoder(WORDS)
    assert [encode(t or "") for t in texts] == [encoded(encode._tokenizer, t or "") for t in texts]


def test_token_files_hold_all_documents_in_order(docs):
    want = ids_by_doc(docs)
    files = write_token_files(docs, WORDS, 2, length=64)
    start = 0
    for r in read_documents(files).orderBy("start").collect():
        ids = want.pop(r["doc_id"])
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not want
    batch = next(iter(open_sequences(files.first()["path"])))
    assert batch.schema.field("tokens").type == pa.list_(pa.uint16(), 64)
    assert batch.column("tokens").flatten().to_numpy(zero_copy_only=True).dtype == np.uint16


def test_packing_keeps_every_id_once_with_little_padding(docs):
    want = ids_by_doc(docs)
    rows = pack(docs, WORDS, 2, length=256, open_windows=4).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    for doc, ids in want.items():
        assert b"".join(x for _, x, _ in sorted(pieces[doc])) == ids
        assert {n for _, _, n in pieces[doc]} == {len(ids) // 4}
    for parts in sequences.values():
        end = 0
        for at, n in sorted(parts):
            assert at == end
            end += n
        assert end <= 256
    assert len(sequences) * 256 < 1.2 * sum(len(x) // 4 for x in want.values()) + 8 * 256


def test_packing_hands_over_batches_of_a_few_megabytes(spark, monkeypatch):
    import pyspark

    steps = []
    monkeypatch.setattr(pyspark.TaskContext, "get", lambda: pyspark.TaskContext())
    monkeypatch.setattr(pyspark.TaskContext, "partitionId", lambda self: 0)
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, step, schema: steps.append(step) or spark.createDataFrame([], schema))
    pack(docs, WORDS, 2)
    texts = pa.RecordBatch.from_pydict({"id": range(60), "text": ["the cat " * 25_000] * 60})
    made = list(steps[0](iter([texts])))
    assert sum(len(ids) for b in made for ids in b.column("ids").to_pylist()) == 60 * 50_001 * 4
    assert max(b.nbytes for b in made) < 5_000_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, PIECES).isEmpty()
    assert pack(none, WORDS, 2).isEmpty()
    assert read_documents(write_token_files(none, WORDS, 2)).isEmpty()
