"""Byte-level BPE: texts to token ids and back, for any rank file of base64 tokens.

Merging pairs one by one takes time that grows faster than the text. Here the ids
are found from left to right instead: take the longest token that fits, and go back
to a shorter one where merging would not have left it beside the token before. That
test unwinds how both tokens were merged and depends on nothing but the two, so its
results are kept; a position from which no token fits is never tried twice. The
ids are those of pairwise merging, in linear time.

Bytes are matched as Latin-1 characters, one for each byte, so that the trie of an
Aho-Corasick automaton over text finds the longest token from a position.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm import words as w

#: How texts are cut before merging: English endings, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A Python worker remembers the ids of the first so many pieces that it meets, but of none longer than this.
PIECES_KEPT, LONGEST_KEPT = 1 << 18, 64
TOKENS = "doc_id long, tokens array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class _Pieces(dict):
    """Ids, as 32-bit numbers, of pieces met before; others are encoded, and kept unless they are long."""

    def __init__(self, encode_piece: Callable[[bytes], list[int]]):
        self._encode = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece.encode())).tobytes()
        if len(piece) <= LONGEST_KEPT and len(self) < PIECES_KEPT:
            self[piece] = ids
        return ids


class BytePairs:
    """Encoder for one vocabulary, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for rank, token in self.tokens.items()}
        self.pieces = regex.compile(split).findall
        self._known = _Pieces(self.encode_piece)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self.fit = lru_cache(maxsize=1 << 17)(self._fit)
        self._found: dict[str, int] = {}
        for rank, token in sorted(self.tokens.items()):
            if len(token) == 1 or self._find_halves(rank, token):
                self._found[token.decode("latin-1")] = rank
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._found:
            self._automaton.add_word(token)
        self._longest = max(map(len, self._found))
        self._shorter = {rank: self._token(token[:-1]) for token, rank in self._found.items()}
        self.fit.cache_clear()

    def _find_halves(self, rank: int, token: bytes) -> bool:
        """Record the last merge that builds a token; one that no merges build only stands for a whole piece."""
        for cut in range(len(token) - 1, 0, -1):
            a, b = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            built = all(x < rank and (x in self._halves or self.size[x] == 1) for x in (a, b))
            if built and self._fit(a, b):
                self._halves[rank] = a, b
                self._merged[a, b] = rank
                return True
        return False

    def _fit(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        The merges that built them are undone, the latest first; at no time may the
        pair at their border have had a merge that was due earlier. Merges of one
        rank go from left to right.
        """
        due = sys.maxsize
        while True:
            if self._merged.get((a, b), due) < due:
                return False
            left, right = self._halves.get(a), self._halves.get(b)
            if right and (not left or b >= a):
                due, b = b + 1, right[0]
            elif left:
                due, a = a, left[1]
            else:
                return True

    def _token(self, text: str) -> int | None:
        """The longest token that a text of bytes begins with; none for no text."""
        size = self._automaton.longest_prefix(text)
        while size and text[:size] not in self._found:
            size -= 1
        return self._found[text[:size]] if size else None

    def encode_piece(self, raw: bytes) -> list[int]:
        """Ids of one piece of text; a piece that is a token as a whole has one id."""
        if raw in self.ranks:
            return [self.ranks[raw]]
        text, end, most = raw.decode("latin-1"), len(raw), self._longest
        size, fit, shorter, longest = self.size, self.fit, self._shorter, self._token
        token = longest(text[:most])
        ids, at, dead = [token], size[token], set()     # ``at`` is where the last of the ids ends
        while at < end:
            last, token = ids[-1], longest(text[at:at + most])
            while token is not None and (not fit(last, token) or at + size[token] in dead):
                token = shorter[token]
            while token is None:
                # nothing goes on from here: put a shorter token in place of the last one
                dead.add(at)
                token = ids.pop()
                at -= size[token]
                while token is not None and (at + size[token] in dead or (ids and not fit(ids[-1], token))):
                    token = shorter[token]
            ids.append(token)
            at += size[token]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit numbers."""
        return b"".join(map(self._known.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def _coder(ranks: Broadcast) -> BytePairs:
    """The encoder of a worker, built once for all its tasks."""
    return BytePairs(ranks.value)


@lru_cache(maxsize=2)
def _token_bytes(ranks: Broadcast) -> pa.Array:
    """The bytes of each token by its id; unused ids are null."""
    tokens: list[bytes | None] = [None] * (max(ranks.value.values()) + 1)
    for token, rank in ranks.value.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _encoded(texts: pa.Array, coder: BytePairs) -> pa.ListArray:
    """Token ids of each text; null texts have none."""
    rows = [coder.encode(text or "") for text in texts.to_pylist()]
    bounds = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def _decoded(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of ids: those of all tokens in one buffer, cut where a list ends."""
    found = tokens.take(ids.flatten())
    cuts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
    upto = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts[upto]), found.buffers()[2]]).cast(pa.binary())


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """One row per document: doc_id and the ``tokens`` of its whole text.

    With ``decode``, the bytes that the tokens stand for are added as ``decoded``, a check
    that nothing was lost. Null and empty texts have no tokens; repeated documents each get
    a row; other columns are left out. Special tokens in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                columns = {"doc_id": block.column("doc_id"), "tokens": _encoded(block.column("text"), _coder(shared))}
                if decode:
                    columns["decoded"] = _decoded(columns["tokens"], _token_bytes(shared))
                yield pa.RecordBatch.from_pydict(columns)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, f"{TOKENS}, decoded binary" if decode else TOKENS))


def decode_documents(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add to rows of (doc_id, tokens) the bytes, ``decoded``, that the tokens stand for; null tokens are none."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decoded(batch.column("tokens"), _token_bytes(shared))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "tokens", "decoded"])
    return coded.select("doc_id", "tokens").mapInArrow(run, f"{TOKENS}, decoded binary")


def tokens_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text that they decode to."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encode_documents(docs, ranks, decode=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
