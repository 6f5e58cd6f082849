"""Token ids of whole texts with the ``tokenizers`` library, each distinct word encoded once.

Both supported kinds of vocabulary split a text at white space, and between a letter
and a punctuation mark, before anything else.  So a single space between two other
characters can begin a new piece without changing an id, and so can such a mark.
Most pieces recur; their ids are remembered per worker.  Texts in which a space
touches other white space are encoded in one piece.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# All Unicode white space, as the tokenizers' patterns see it.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
ENDS = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([,.;:!?])"  # a letter and a mark after it


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """The definition in ``folder`` (default: the folder in TOKENIZER_DIR), to send to executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return tokenizer_bytes(name, folder).decode()


class Encoder:
    """Encodes Arrow string arrays; special tokens' names in a text are ordinary text."""

    marks = True  # a mark after a letter begins a new piece
    remembered = 600_000
    _made: dict[int, "Encoder"] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition, *others) -> "Encoder":
        """One encoder per worker process and definition."""
        key = hash((cls, definition))
        if key not in cls._made:
            cls._made[key] = cls(definition, *others)
        return cls._made[key]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that each begin with their only space, encoded as one text and cut again."""
        found = self.tokenizer.encode("".join(words), add_special_tokens=False)
        last = np.searchsorted(np.cumsum([len(w) for w in words]), [stop for _, stop in found.offsets])
        stops = (4 * np.searchsorted(last, np.arange(len(words) + 1))).tolist()
        data = array("I", found.ids).tobytes()
        return [data[a:b] for a, b in zip(stops, stops[1:])]

    def _encode_others(self, texts: list[str]) -> Iterator[bytes]:
        for n in range(0, len(texts), 5_000):  # the library's results are far larger than their ids
            for found in self.tokenizer.encode_batch_fast(texts[n:n + 5_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids, as the bytes of 32-bit integers."""
        known = self.known
        ids = list(map(known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        words = [i for i in new if len(pieces[i]) <= 40 and pieces[i][1:] == pieces[i].strip() != ""]
        for n in range(0, len(words), 500):  # many at once take the library half the time
            part = words[n:n + 500]
            for i, found in zip(part, self._encode_words([pieces[i] for i in part])):
                ids[i] = found
        others = [i for i in new if ids[i] is None]
        for i, found in zip(others, self._encode_others([pieces[i] for i in others])):
            ids[i] = found
        if len(known) < self.remembered:  # frequent words come early
            known.update((pieces[i], ids[i]) for i in new if len(pieces[i]) <= 40)
        return ids

    def flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty), and the offsets of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if pc.any(pc.match_substring(texts, "\0")).as_py():
            pieces, counts = texts, np.ones(len(texts), np.int64)
        else:
            whole = pc.match_substring_regex(texts, f"[{SPACE}] | [{SPACE}]| $")
            words = pc.replace_substring(texts, " ", "\0 ")
            if self.marks:
                words = pc.replace_substring_regex(words, ENDS, "\\1\0\\2")
            lists = pc.split_pattern(pc.if_else(whole, texts, words), "\0")
            pieces, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
        pieces = pieces.dictionary_encode()
        ids = self._ids(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = np.frombuffer(b"".join(ids), np.uint32)
        used = pieces.indices.to_numpy()
        each = lengths[used]
        stops = np.cumsum(each)
        at = np.repeat((np.cumsum(lengths) - lengths)[used] - (stops - each), each)
        at += np.arange(len(at))
        offsets = np.concatenate([[0], np.concatenate([[0], stops])[np.cumsum(counts)]]).astype(np.int64)
        return table[at], offsets

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`flat`, with ``end`` after each text."""
        ids, offsets = self.flat(texts)
        return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))
