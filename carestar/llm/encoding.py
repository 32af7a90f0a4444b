"""Token ids of whole texts, with the ids of recent words remembered.

The tokenizers library encodes about 1 MB of text a second; most words of a
corpus repeat, so each worker encodes a word once and joins remembered ids.
That is exact for tokenizers that drop white space before they merge: no
token then depends on what stands beyond a space.  A new word of Latin
letters, with or without closing marks, skips the library's slow text rules:
what they make of each letter is asked once and looked up from then on.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice
from struct import pack

#: How a splitting rule sets runs of letters, single digits and runs of marks apart.
LETTERS_APART = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters that are one character in composed form and have a lower case of their own.
LETTERS = "A-Za-zÀ-ÖØ-öø-įĴ-ķĹ-ňŊ-ž"
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


class WordIds(dict):
    """Ids per word as little-endian unsigned 32-bit integers, encoded at the first lookup."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        self._plain = re.compile(f"([{LETTERS}]+)([.,;:!?*$%&#|]*)").fullmatch
        letters = [c for c in map(chr, range(0x180)) if re.fullmatch(f"[{LETTERS}]", c)]
        self._written = str.maketrans({c: self._prepared(c) for c in letters})

    def _prepared(self, letter: str) -> str:
        """The letter as the merges see it."""
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(letter))[0][0]

    def __missing__(self, word: str) -> bytes:
        found = self._plain(word)
        if not found:
            ids = encoded(self._tokenizer, word)
        elif found[2]:
            ids = self[found[1]] + self[found[2]]
        else:
            tokens = [t.id for t in self._merge(word.translate(self._written))]
            ids = pack(f"<{len(tokens)}I", *tokens)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Drop the older half once there are too many."""
        if len(self) > REMEMBERED_WORDS:
            for word in list(islice(self, len(self) // 2)):
                del self[word]


def encoded(tokenizer, text: str) -> bytes:
    """Ids of ``text`` as the library gives them, without added special tokens."""
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids under a tokenizers JSON file."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._words = WordIds(self._tokenizer) if words_stand_alone(tokenizer_file) else None

    def __call__(self, text: str) -> bytes:
        if self._words is None:
            return encoded(self._tokenizer, text)
        ids = b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))
        self._words.forget()
        return ids


def words_stand_alone(tokenizer_file: str) -> bool:
    """Whether the tokenizer drops white space, splits by kind of character and ties no word to its neighbours."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = next((s for s in steps if s.get("type") == "Split"), {})
    return (split.get("behavior") == "Removed" and bool(split.get("invert"))
            and LETTERS_APART in split.get("pattern", {}).get("Regex", "")
            and not any(s.get("add_prefix_space") for s in steps)
            and not any(t.get(k) for t in spec.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word")))


_ENCODERS: dict[str, TextEncoder] = {}  # one per worker process and tokenizer


def encoder(tokenizer_file: str) -> TextEncoder:
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
