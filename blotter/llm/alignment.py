"""Tokens of two tokenizers side by side, in the smallest groups that cover the same bytes.

Both libraries say which characters each token covers.  Those spans are the coarse
cuts.  Where several tokens share one character, as parts of a multi-byte character
and byte-fallback tokens do, the tokens' own bytes say where each of them ends.  A group
ends wherever a token of either side does.

Words recur, so each is aligned once and remembered.  Corpus-wide counts of tokens that
overlap say which token of one vocabulary stands best for one of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.llm.tokens import Encoder
from blotter.llm.words import portions
from blotter.session import ship_package

FIRST, OTHER, UNLIKE, ID = 1 << 31, 1 << 30, 1 << 29, (1 << 24) - 1  # marks on a token, beside its id
IDS = 1 << 17  # more than either vocabulary has
PAIRS = 1 << 21  # id pairs that one broadcast holds
SCORES = ("n_best", "count_sum")
SMALL = 1 << 20  # bytes of marked ids that are read at once


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary."""
    from tokenizers import Tokenizer

    tokenizer, alphabet = Tokenizer.from_str(definition), byte_alphabet()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode() for name in names]


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every id of a sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [bytes([int(name[1:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes: by its span, and within a shared character by the tokens' own bytes."""
    shared = np.diff(spans, prepend=0) != sizes
    return np.where(shared, np.cumsum(sizes), spans)


class PairEncoder(Encoder):
    """Gives both tokenizers' marked ids for texts that begin with a space."""

    marks = False  # a sentencepiece vocabulary may join a letter and a mark
    remembered = 250_000  # a word has two lists of ids here

    def __init__(self, definitions: tuple[str, bytes], tokens: tuple[list[bytes], list[bytes]]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(definitions[0])
        self.pieces = SentencePieceProcessor(model_proto=definitions[1])
        self.a_tokens, self.b_tokens = tokens
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_tokens, self.b_tokens))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        text = "".join(words)
        data = text.encode()
        a = self.tokenizer.encode(text, add_special_tokens=False)
        b = list(self.pieces.encode(text[1:], return_type="proto").pieces)  # the library adds the space
        a_ids, b_ids = a.ids, [p.id for p in b]
        if any(b"".join(map(tokens.__getitem__, ids)) != data for tokens, ids in ((self.a_tokens, a_ids), (self.b_tokens, b_ids))):
            if len(words) > 1:
                return [found for word in words for found in self._encode_words([word])]
            return [np.uint32(UNLIKE).tobytes()]
        characters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        a_ids, b_ids = np.array(a_ids, np.uint32), np.array(b_ids, np.uint32)
        a_ends = token_ends(characters[[stop for _, stop in a.offsets]], self.a_sizes[a_ids])
        b_ends = token_ends(np.array([p.end for p in b]) + 1, self.b_sizes[b_ids])
        ending = np.zeros((2, len(data) + 1), bool)
        ending[0, a_ends] = ending[1, b_ends] = ending[:, 0] = True
        first = np.where(ending[0] & ending[1], np.uint32(FIRST), np.uint32(0))  # on a token that begins where both sides have an end
        marked = [ids | first[np.append(0, ends[:-1])] | np.uint32(side) for ids, ends, side in ((a_ids, a_ends, 0), (b_ids, b_ends, OTHER))]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) if len(data) == len(text) else [len(w.encode()) for w in words]
        word = np.searchsorted(np.cumsum(sizes), np.concatenate([a_ends, b_ends]))
        order = np.argsort(word, kind="stable")
        stops = (4 * np.searchsorted(word[order], np.arange(len(words) + 1))).tolist()
        found = np.concatenate(marked)[order].tobytes()
        return [found[i:j] for i, j in zip(stops, stops[1:])]

    def _encode_others(self, texts: list[str]) -> Iterator[bytes]:
        return (self._encode_words([t])[0] if t else b"" for t in texts)

    def marked(self, texts: pa.Array) -> pa.Array:
        """Both sides' marked ids of each text, with a space before it; none for a null or empty one, or if bytes differ."""
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        found, offsets = self.flat(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        kept = ~np.isin(owner, owner[found & np.uint32(UNLIKE) != 0])
        stops = 4 * np.searchsorted(owner[kept], np.arange(len(texts) + 1))
        return packed(found[kept].tobytes(), stops.tolist())


def packed(found: bytes, stops: list[int]) -> pa.Array:
    """The parts of ``found`` between the stops, each compressed after its size in four bytes.

    Spark passes thousands of rows to Python at once, and marked ids take three times the room of their text.
    """
    codec = pa.Codec("zstd", 1)
    return pa.array([(j - i).to_bytes(4, "little") + (codec.compress(found[i:j], asbytes=True) if i < j else b"")
                     for i, j in zip(stops, stops[1:])], pa.binary())


def unpacked_sizes(tokens: pa.Array) -> np.ndarray:
    """How many bytes each of the packed parts has."""
    return np.frombuffer(b"".join(pc.binary_slice(tokens, 0, 4).to_pylist()), np.uint32).astype(np.int64)


def unpacked(tokens: pa.Array) -> bytes:
    """The packed parts, joined."""
    codec = pa.Codec("zstd")
    return b"".join(codec.decompress(part[4:], size, asbytes=True)
                    for part, size in zip(tokens.to_pylist(), unpacked_sizes(tokens).tolist()) if size)


class Marked:
    """The marked ids of many texts, one side at a time."""

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        lengths = unpacked_sizes(texts) // 4
        self.stops = np.concatenate([[0], np.cumsum(lengths)])
        found = np.frombuffer(unpacked(texts), np.uint32)
        owner, other = np.repeat(np.arange(self.rows), lengths), found & np.uint32(OTHER) != 0
        self.sides = [(found[own], owner[own]) for own in (~other, other)]

    def groups(self) -> pa.Array:
        """Each text's groups of ids."""
        lists = []
        for tokens, owner in self.sides:
            first = np.flatnonzero(tokens & np.uint32(FIRST))
            lists.append(pa.ListArray.from_arrays(np.append(first, len(tokens)).astype(np.int32), (tokens & np.uint32(ID)).astype(np.int32)))
            stops = np.searchsorted(owner[first], np.arange(self.rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(stops, pa.StructArray.from_arrays(lists, ["a", "b"]))

    def links(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id pair of every two tokens that overlap, as ``a << 32 | b``, and the row each belongs to."""
        (a, owner), (b, _) = self.sides
        a, b = a & np.uint32(ID), b & np.uint32(ID)
        a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        ending = np.zeros(int(a_ends[-1]) + 1 if len(a) else 0, np.uint8)  # by byte: 1 where a token of the first side ends, 2 of the other
        ending[a_ends] = 1
        ending[b_ends] |= 2
        ends = ending[np.flatnonzero(ending)]  # between two neighbouring ends lies one overlap
        a_at, b_at = (np.cumsum(here) - here for here in (ends & 1, ends >> 1))
        return a[a_at].astype(np.int64) << 32 | b[b_at], owner[a_at]

    def digests(self) -> list[str]:
        """The SHA-256 of each text's groups as ``a1,a2|b1;a3|b2``; an empty string without tokens."""
        a, b = (tokens for tokens, _ in self.sides)
        a_first, b_first = (tokens & np.uint32(FIRST) != 0 for tokens in (a, b))
        a_starts, b_starts = np.append(np.flatnonzero(a_first), len(a)), np.flatnonzero(b_first)
        codes = np.empty(len(a) + len(b), np.int64)  # a group's first side comes before its second
        codes[np.arange(len(a)) + b_starts[np.cumsum(a_first) - 1]] = (a & np.uint32(ID)) + np.where(a_first, IDS, 0)
        codes[np.arange(len(b)) + a_starts[np.cumsum(b_first)]] = (b & np.uint32(ID)) + np.where(b_first, 2 * IDS, 0)
        _, offsets, data = written_ids().take(pa.array(codes)).buffers()
        stops = np.frombuffer(offsets, np.int64)[self.stops].tolist() if len(codes) else [0] * (self.rows + 1)
        data = memoryview(data or b"")
        return [hashlib.sha256(data[i + 1:j]).hexdigest() if i < j else "" for i, j in zip(stops, stops[1:])]


@cache
def written_ids() -> pa.Array:
    """Every id in decimal after a comma, then after a semicolon, then after a bar."""
    return pa.array([f"{mark}{i}" for mark in ",;|" for i in range(IDS)], pa.large_string())


def small(batches) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``SMALL`` bytes of marked ids; a longer text comes alone."""
    for batch in batches:
        total = np.cumsum(unpacked_sizes(batch.column("tokens")))
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(int(np.searchsorted(total, before + SMALL, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def read_groups(batches) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        groups = Marked(batch.column("tokens")).groups()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), groups, *map(batch.column, SCORES)], ["doc_id", "groups", *SCORES])


def read_descriptions(batches) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        marked = Marked(batch.column("tokens"))
        (a, owner), (_, other) = marked.sides
        n_a, n_b, n_groups = (np.bincount(rows, minlength=marked.rows) for rows in (owner, other, owner[a & np.uint32(FIRST) != 0]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)),
             *map(batch.column, SCORES), pa.array(marked.digests(), pa.string())], [*DESCRIBED, "groups_sha256"])


# Forms of aligned rows: how they are read from batches with tokens, and their columns.
Form = tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]
DESCRIBED = ("doc_id", "n_a", "n_b", "n_groups", "n_links", *SCORES)
TOKENS: Form = (iter, "doc_id long, tokens binary, n_best long, count_sum long")
GROUPS: Form = (read_groups, "doc_id long, groups array<struct<a:array<int>,b:array<int>>>, n_best long, count_sum long")
DESCRIPTION: Form = (read_descriptions, ", ".join(f"{n} long" for n in DESCRIBED) + ", groups_sha256 string")


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes, form: Form = TOKENS) -> DataFrame:
    """Align every whole text's tokens: ``doc_id, tokens, n_best, count_sum``.

    ``tokens`` holds the ids of both vocabularies, each with a mark if it begins a group, compressed;
    :func:`token_groups` and :func:`describe_groups` read it.  With the ``form`` GROUPS or DESCRIPTION the
    rows come as those functions return them, without another pass through Python.  A link is two overlapping
    tokens, and its count is how often its two ids are linked in all documents.  ``n_best``
    is how many of a document's links have the highest count that their second id has, ties
    included, and ``count_sum`` adds up the counts.  Both tokenizers see the text with a
    space before it.  A null or empty text has no tokens, nor has one whose bytes
    a tokenizer changes.  Every row has a row of its own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokens = byte_level_tokens(byte_level), piece_tokens(pieces)
    shared = spark.sparkContext.broadcast(((byte_level, pieces), tokens))
    sizes = spark.sparkContext.broadcast([np.array(list(map(len, t))) for t in tokens])

    def align(batches):
        encoder = PairEncoder.of(*shared.value)
        for batch in portions(batches, 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoder.marked(batch.column("text"))], ["doc_id", "tokens"])

    rows = stored(documents.select("doc_id", "text").mapInArrow(align, "doc_id long, tokens binary"), "alignments")

    def count(batches):
        for batch in small(batches):
            pair, times = np.unique(Marked(batch.column("tokens")).links(*sizes.value)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])

    counts = stored(rows.select("tokens").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")),
                    "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    most = counts.groupBy(second).agg(F.max("times").alias("most"))
    judged = counts.withColumn("b", second).join(most, "b").select("pair", "times", (F.col("times") == F.col("most")).alias("best"))
    portions_of_pairs = counts.count() // PAIRS + 1

    def add(part, read=TOKENS[0]):
        def scored(batches):
            pair, times, best = part.value
            for batch in small(batches):
                found, row = Marked(batch.column("tokens")).links(*sizes.value)
                at = np.minimum(np.searchsorted(pair, found), max(len(pair) - 1, 0))
                known = pair[at] == found if len(pair) else np.zeros(len(found), bool)
                at, stops = at[known], np.searchsorted(row[known], np.arange(batch.num_rows + 1))
                sums = [np.diff(np.append(0, np.cumsum(values[at]))[stops]) for values in (best, times)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *(pc.add(batch.column(c), pa.array(s)) for c, s in zip(SCORES, sums))], batch.schema.names)
        return lambda batches: read(scored(batches))

    rows = rows.withColumns({c: F.lit(0).cast("long") for c in SCORES})
    for i in range(portions_of_pairs):  # each broadcast has a bounded size, however many pairs there are
        table = judged.where(F.pmod(F.xxhash64("pair"), F.lit(portions_of_pairs)) == i).toArrow().sort_by("pair")
        part = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "times", "best")])
        read, schema = form if i == portions_of_pairs - 1 else TOKENS
        rows = (stored(rows, "scored") if i else rows).mapInArrow(add(part, read), schema)
    return rows


def token_groups(aligned: DataFrame) -> DataFrame:
    """Aligned rows with ``groups``, the ids of both vocabularies group by group, for ``tokens``."""
    return aligned.mapInArrow(*GROUPS)


def describe_groups(aligned: DataFrame) -> DataFrame:
    """Aligned rows with the numbers of tokens, groups and links, and a digest of the groups, for ``tokens``."""
    return aligned.mapInArrow(*DESCRIPTION)
