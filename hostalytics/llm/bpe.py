"""Byte-level BPE encoding and decoding.

The merge ranks are compiled, as texts need it, into a deterministic transducer
that reads a piece byte by byte and emits a token once no continuation can
change it. Decoding turns ids into text through an incremental UTF-8 decoder.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern published with the vocabulary: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = re.compile(r" \s")
LAST_LATIN = "\u0250"
#: Texts whose tokens are handed over at once.
ROWS_AT_ONCE = 256
#: Transducer states that a worker remembers, and pieces of one generation; what is beyond them is worked out each time.
MOST_STATES, MOST_PIECES, MOST_PAIRS = 60_000, 120_000, 500_000


def read_ranks(path: str | None = None) -> list[bytes]:
    """Tokens in order of their rank, from a file of lines ``<base64 token> <rank>``; read on the driver.

    Without a path, ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class Transducer:
    """Lazily determinised transducer from the bytes of a piece to its BPE tokens.

    A state holds the ways in which the bytes read so far can go on: the node of a
    token begun and the token before it. BPE accepts a token sequence exactly if
    each pair of neighbours survives merging on its own, so at most one way ends at a
    byte. The token that ends there is all that has to be remembered of the past:
    once a single way is left, the tokens up to it are emitted, last one first.
    Tokens not yet emitted are no part of a state, so pieces share most states.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens, self.ranks = tokens, {token: i for i, token in enumerate(tokens)}
        self.child: dict[int, int] = {}
        self.ends, self.inner = [-1], set()
        for i, token in enumerate(tokens):
            node = 0
            for byte in token:
                self.inner.add(node)
                edge = node << 8 | byte
                node = self.child.setdefault(edge, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node] = i
        self.spines: dict[int, tuple[list[int], list[int]]] = {}
        self.pairs: dict[int, bool] = {}
        start = ((0, -1),)
        self.known, self.states, self.moves = {start: 0}, [start], {}

    def edges(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens that stand at the left and at the right edge of a token while its bytes merge, last the token.

        A token that merging never forms from its own bytes has no edges.
        """
        if token not in self.spines:
            parts, ranks, none = [bytes([byte]) for byte in self.tokens[token]], self.ranks, len(self.ranks)
            left, right = [ranks[parts[0]]], [ranks[parts[-1]]]
            while len(parts) > 1:
                rank, at = min((ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == none:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                left += [rank] * (at == 0)
                right += [rank] * (at == len(parts) - 1)
            self.spines[token] = (left, right) if len(parts) == 1 else ([], [])
        return self.spines[token]

    def follows(self, before: int, token: int) -> bool:
        """Remembered result of ``survives``."""
        pair = before << 32 | token
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self.survives(before, token)
        return found

    def survives(self, before: int, token: int) -> bool:
        """Whether the token can stand after another one, or at the start (-1): no merge across their border comes first."""
        ys = self.edges(token)[0]
        if before < 0 or not ys:
            return bool(ys)
        xs, tokens, none = self.edges(before)[1], self.tokens, len(self.ranks)
        i = j = 0
        while True:
            across = self.ranks.get(tokens[xs[i]] + tokens[ys[j]], none)
            x, y = xs[i + 1] if i + 1 < len(xs) else none, ys[j + 1] if j + 1 < len(ys) else none
            if across < x and across <= y and across < none:
                return False
            if x == y == none:
                return True
            i, j = (i + 1, j) if x <= y else (i, j + 1)

    def step(self, ways: tuple, byte: int) -> tuple[tuple, int]:
        """The ways after one more byte, and the token that ends there or -1."""
        found, ended, child, ends, inner = [], -1, self.child, self.ends, self.inner
        for node, before in ways:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            token = ends[node]
            if token >= 0 and ended < 0 and self.follows(before, token):
                found.append((0, token))
                ended = token
            if node in inner:
                found.append((node, before))
        return tuple(found), ended

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        moves, states, out, ended, state, ways = self.moves, self.states, [], [], 0, self.states[0]
        for byte in piece:
            edge = state << 8 | byte
            if edge in moves:
                state, token, certain = moves[edge]
            else:
                ways, token = self.step(states[state] if state >= 0 else ways, byte)
                certain = token >= 0 and len(ways) == 1
                following = self.known.get(ways, -1)
                if following < 0 and len(states) < MOST_STATES:
                    following = self.known[ways] = len(states)
                    states.append(ways)
                if state >= 0 and following >= 0:
                    moves[edge] = following, token, certain
                state = following
            ended.append(token)
            if certain:
                out += self.path(ended) if len(ended) > 1 else ended
                ended = []
        return out + self.path(ended) if ended else out

    def path(self, ended: list[int]) -> list[int]:
        """The tokens that lead to the last byte, from the token that ends at each byte."""
        found, at = [], len(ended)
        while at:
            found.append(ended[at - 1])
            at -= len(self.tokens[found[-1]])
        return found[::-1]


class _Packed(dict):
    """Packed ids of texts met lately, by what ``find`` makes of a new one; a full generation is replaced by the next."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self[text] = self.older.get(text) or self.find(text)
        return ids


class Encoder:
    """Packed token ids (little-endian, 32 bits) of whole texts."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT) -> None:
        transducer, pieces = Transducer(tokens), regex.compile(split).findall
        packed = lambda piece: struct.pack(f"<{len(ids := transducer.encode(piece.encode()))}I", *ids)
        self.piece = _Packed(packed)
        self.whole = lambda text: b"".join(map(self.piece.__getitem__, pieces(text)))
        one_piece = lambda word: word.isalpha() and max(word) < LAST_LATIN  # needs no splitting
        self.word = _Packed(lambda word: packed(" " + word) if one_piece(word) else self.whole(" " + word))
        self.by_word = split == SPLIT

    def encode(self, text: str) -> bytes:
        """With the standard pattern a piece starts at each space before a visible sign, so such words are looked up whole."""
        if not self.by_word or SPACES.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.word.__getitem__, words))


_KEPT: list = [None, None]  # the vocabulary that this worker used last, and its encoder


def _encoder(tokens: list[bytes], split: str) -> Encoder:
    if _KEPT[0] != (tokens, split):
        _KEPT[:] = (tokens, split), Encoder(tokens, split)
    return _KEPT[1]


def decoded(ids: Iterable[int], tokens: list[bytes], at_once: int = 1 << 16) -> Iterator[str]:
    """Text of the ids, part by part; a character whose bytes are spread over parts comes whole, invalid bytes as U+FFFD."""
    machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
    for start in range(0, len(ids), at_once):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[start:start + at_once])))
    yield machine.decode(b"", final=True)


def encode(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text", split: str = SPLIT, round_trip: bool = False) -> DataFrame:
    """All rows as ``doc`` (their columns besides the text) with ``tokens``, the ids of its text as array<int>; null and empty texts have none.

    With ``round_trip`` there are ``packed``, the ids as little-endian 32-bit numbers, and
    ``decoded``, the text that they decode to, instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.value
        encoder = _encoder(tokens, split)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.column("doc").slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(text or "") for text in batch.column("text").slice(start, ROWS_AT_ONCE).to_pylist()]
                if round_trip:
                    texts = ["".join(decoded(np.frombuffer(i, "<i4").tolist(), tokens)) for i in ids]
                    yield pa.RecordBatch.from_arrays([rows, pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc", "packed", "decoded"])
                else:
                    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype("i4")
                    flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                    yield pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc", "tokens"])

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("doc"), F.col(text_col).alias("text"))
    kind = T.StructType().add("doc", rows.schema["doc"].dataType)
    kind = kind.add("packed", T.BinaryType()).add("decoded", T.StringType()) if round_trip else kind.add("tokens", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(run, kind)


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a rank file and send it to all workers; a vocabulary has a fixed size, about a megabyte."""
    return spark.sparkContext.broadcast(read_ranks(path))
