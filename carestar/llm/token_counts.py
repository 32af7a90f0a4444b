"""Token counts of whole texts, by merging adjacent symbols.

The count of a text under a byte-pair vocabulary needs no token ids: start
from one symbol per character (a character outside the vocabulary stands for
its UTF-8 bytes) and merge neighbours until none can be merged; the symbols
that are left are the tokens.  Neighbours wait in a heap by the rank of the
piece they form, and symbols are a linked list, so a text of n characters
takes O(n log n) steps whatever it holds.

Texts are counted word by word where no piece of the vocabulary spans two
words, and the counts of recent words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import text_or_empty

SPACE = "▁"  # how the vocabulary writes a space
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text into words, finest first.  One is right for a vocabulary if no piece spans two of its words.
WORDS = [re.compile(x) for x in (
    f"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+|\n+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
)]
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


def merges(word: str, ranks: dict[str, int]) -> int:
    """How many merges ``word`` allows, lowest rank first and then leftmost."""
    n, rank_of = len(word), ranks.get
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
    if not heap:
        return 0
    heapify(heap)
    end = list(range(1, n + 2))  # end[i]: where the symbol starting at i ends; 0 once it is merged away
    before = list(range(-1, n))  # before[i]: where the symbol left of i starts
    done = 0
    while heap:
        _, left, stop = heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two symbols has been merged since
        done += 1
        end[left], end[middle], before[stop] = stop, 0, left
        if stop < n and (rank := rank_of(word[left:end[stop]])) is not None:
            heappush(heap, (rank, left, end[stop]))
        if left and (rank := rank_of(word[before[left]:stop])) is not None:
            heappush(heap, (rank, before[left], stop))
    return done


class WordCounts(dict):
    """Tokens per word, counted at the first lookup."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self._ranks = ranks
        self._characters = {p for p in ranks if len(p) == 1}

    def __missing__(self, word: str) -> int:
        count = len(word) - merges(word, self._ranks)
        if not self._characters.issuperset(word):  # a character outside the vocabulary is its bytes, which never merge
            count += sum(len(c.encode()) - 1 for c in word if c not in self._characters)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = count
        return count

    def forget(self) -> None:
        """Drop the older half once there are too many."""
        if len(self) > REMEMBERED_WORDS:
            for word in list(islice(self, len(self) // 2)):
                del self[word]


class TokenCounter:
    """Counts tokens as the vocabulary in a sentencepiece BPE model file gives them."""

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        # Scores fall with the order in which merges were learned.
        ranks = {m.id_to_piece(i): -m.get_score(i) for i in range(m.get_piece_size())
                 if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))}
        joined = [p for p in ranks if len(p) > 1]
        if any(c not in ranks for p in joined for c in p):
            raise ValueError(f"{model_file}: a piece holds a character that is no piece itself")
        self._words = next((p.findall for p in WORDS if all(p.fullmatch(x) for x in joined)), lambda text: [text])
        self._counts = WordCounts(ranks)

    def __call__(self, text: str) -> int:
        total = sum(map(self._counts.__getitem__, self._words(self._model.normalize(text))))
        self._counts.forget()
        return total


_COUNTERS: dict[str, TokenCounter] = {}  # one per worker process and model


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Whole texts are counted, without begin, end or added special tokens;
    strings that look like special tokens are ordinary text.  A NULL text
    counts as empty (0 tokens).  Repeated rows and NULL ids give a row each;
    other columns are not read.  ``model_file`` must be readable on every
    executor.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _COUNTERS:
            _COUNTERS[model_file] = TokenCounter(model_file)
        count = _COUNTERS[model_file]
        for batch in batches:
            tokens = pa.array((count(t.as_py()) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), tokens],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
