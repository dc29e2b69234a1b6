"""Byte-level BPE as a finite-state transducer, built lazily, and streaming decoding.

Reading a word byte by byte, the encoding of what was read so far ends in exactly one token, and that
token depends only on a few bytes before it. A state is therefore the last token that is certain plus
the bytes after it. A token becomes certain, and is emitted, once every token that could still follow
leaves it in place; the longest token bounds how far that looks ahead. States and transitions are
worked out when a text first needs them and kept.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reviewflow.llm.idle import Resting
from reviewflow.llm.pieces import PIECES, Kept, packed
from reviewflow.llm.stages import keyed
from reviewflow.llm.texts import slices
from reviewflow.tables import read_table

# How byte-level vocabularies of this kind split a text before they encode the parts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_STATES = 600_000
DECODED_AT_ONCE = 4096


class Transducer:
    """Encodes single words by the ranks of a vocabulary: the lowest-ranked pair merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {token[:k] for token in ranks for k in range(1, len(token))}
        self.longest = max(map(len, ranks), default=1)
        self.fit: dict[tuple[bytes, bytes], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.number = {(None, b""): 0}
        # Last certain token, open bytes, last token up to each place in them, places where the next token can begin.
        self.states: list[tuple[bytes | None, bytes, tuple[bytes | None, ...], tuple[int, ...]]] = [(None, b"", (None,), (0,))]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.ends: dict[int, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """The definition: merge the pair of lowest rank until no pair is a token."""
        ranks, none = self.ranks, 1 << 60
        parts = [word[k : k + 1] for k in range(len(word))]
        pairs = [ranks.get(word[k : k + 2], none) for k in range(len(word) - 1)]
        while pairs and (rank := min(pairs)) != none:
            at = pairs.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        return parts

    def _fits(self, before: bytes | None, token: bytes) -> bool:
        """Whether a token can follow another in an encoding."""
        key = (before or b"", token)
        if key not in self.fit:
            if len(self.fit) > 4 * KEPT_STATES:
                self.fit.clear()
            self.fit[key] = self.merge(key[0] + token) == ([before, token] if before else [token])
        return self.fit[key]

    def _path(self, last: tuple[bytes | None, ...], end: int) -> tuple[int, ...]:
        """The ids of the encoding up to a place in the open bytes."""
        path = []
        while end:
            path.append(self.ranks[last[end]])
            end -= len(last[end])
        return tuple(path[::-1])

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        certain, open_, last, places = self.states[state]
        open_ += bytes([byte])
        found, live = None, []
        for k in places:  # the longest token that fits is the one that the merges give
            token = open_[k:]
            if found is None and token in self.ranks and self._fits(last[k], token):
                found = token
            if token in self.starts:
                live.append(k)
        last += (found,)
        if found is not None:
            live.append(len(open_))
        # What the encodings up to all live places have in common can't change any more.
        cut = live[0] if live else 0
        for k in live[1:]:
            while cut != k:
                if k > cut:
                    k -= len(last[k])
                else:
                    cut -= len(last[cut])
        out = self._path(last, cut)
        new = (last[cut], open_[cut:])
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append((*new, last[cut:], tuple(k - cut for k in live)))
        step = self.steps[state << 8 | byte] = (self.number[new], out)
        return step

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if word in self.ranks:  # also tokens that no merges lead to
            return [self.ranks[word]]
        if len(self.states) > KEPT_STATES:
            self._clear()
        ids: list[int] = []
        state, steps = 0, self.steps
        for byte in word:
            state, out = steps.get(state << 8 | byte) or self._step(state, byte)
            if out:
                ids += out
        if state not in self.ends:
            last = self.states[state][2]
            self.ends[state] = self._path(last, len(last) - 1)
        ids += self.ends[state]
        return ids


class ByteBpe:
    """Encoding of texts and decoding of ids for the content of a rank file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.transducer = Transducer(self.ranks)
        self.split = regex.compile(pattern)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.kept = Kept(self._encode)

    def _encode(self, piece: str) -> bytes:
        return b"".join(packed(self.transducer.encode(word.encode())) for word in self.split.findall(piece))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.kept.__getitem__, PIECES.findall(text)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def stream(self, ids: Iterable[int], at_once: int = 1) -> Iterator[str]:
        """Text as it becomes readable: bytes of a character that isn't complete yet are held back.

        More tokens `at_once` take less time but come later.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for tokens in batched(ids, at_once):
            if text := decoder.decode(self.decode(tokens)):
                yield text
        if text := decoder.decode(b"", final=True):
            yield text


_kept = Resting(ByteBpe)


def _loaded(ranks: bytes):
    return _kept.use(ranks)


def _decoded_digest(bpe: ByteBpe, ids: Iterable[int]) -> str:
    digest = hashlib.sha256()
    for text in bpe.stream(ids, DECODED_AT_ONCE):
        digest.update(text.encode())
    return digest.hexdigest()


def _round_trip(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(ranks) as bpe:
            for part in slices(batches):
                yield _round_trips(bpe, part)

    return run


def _round_trips(bpe: ByteBpe, part: pa.RecordBatch) -> pa.RecordBatch:
    ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
    numbers = [memoryview(i).cast("I") for i in ids]
    offsets = [0]
    for n in numbers:
        offsets.append(offsets[-1] + len(n))
    flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"), part.column("text_key"), pa.array([len(n) for n in numbers], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat),
            pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()), pa.array([_decoded_digest(bpe, n) for n in numbers], pa.string()),
        ],
        ["doc_id", "text_key", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
    )


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every document by a rank file and decode it again.

    Takes columns doc_id and text and the path of a .tiktoken file, which the session's own process
    reads; returns (doc_id, text_key, n_tokens, ids, ids_sha256, decoded_sha256), one row per input
    row. The digests cover the ids as little-endian unsigned 32-bit integers and the decoded text as UTF-8.
    Special tokens are ordinary text. Null texts are empty; null and repeated ids pass through.
    """
    with open(ranks, "rb") as file:
        content = file.read()
    return keyed(docs).mapInArrow(_round_trip(content), "doc_id bigint, text_key int, n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded(read_table(spark, base_dir, "documents"), path).drop("ids", "text_key")
