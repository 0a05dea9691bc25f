"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one token that can end its BPE
encoding. Storing that token per prefix gives the encoding by walking back,
lets text be appended without touching what is stored, and confines the work
after an edit to the part from the edit on.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import read_documents
from runledger.llm.text_arrays import pieces

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
         r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
# Entries of the word cache; beyond it the cache starts anew.
CACHED_WORDS = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class ByteBpe:
    """A vocabulary of byte strings by merge rank, and the pairs of tokens that may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves = {rank: self._halves(token, rank) for token, rank in ranks.items()}
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or self.halves[rank]:
                self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.ends: dict[int, list[tuple[bytes, float]]] = {}
        self.heads: dict[int, list[tuple[bytes, float]]] = {}
        self.apart = Apart(self)

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging never makes it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], rank))
            if self.ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, kept: dict, rank: int, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stood at one edge of a token while it was merged, each with the rank that used it up."""
        if rank not in kept:
            found, used, at = [], float("inf"), rank
            while True:
                found.append((self.token[at], used))
                if len(self.token[at]) == 1:
                    break
                used, at = at, self.halves[at][side]
            kept[rank] = found
        return kept[rank]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens apart: no merge across their border comes first."""
        for a, a_used in self._edge(self.ends, left, 1):
            for b, b_used in self._edge(self.heads, right, 0):
                merged = self.ranks.get(a + b)
                if merged is not None and merged < a_used and merged <= b_used:
                    return False
        return True


class Apart(dict):
    """What ``ByteBpe.adjacent`` said about pairs of tokens."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[pair] = found = self.bpe.adjacent(*pair)
        return found


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        last, apart = self.last, self.bpe.apart
        seen = max(0, start - self.bpe.longest)
        wanted = start - seen  # the prefix ending here still lacks its last token
        for end, (rank, length) in self.bpe.matches.iter(self.data[seen:].decode("latin-1")):
            if end == wanted:
                before = end + seen - length
                if before == -1 or before >= 0 and apart[last[before], rank]:
                    last.append(rank)
                    wanted += 1

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Edit the text; prefixes that end before the edit keep their tokens."""
        rest = new + self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.bpe.token[found[-1]])
        return found[::-1]


class WordEncoder(dict):
    """Encodings (little-endian 32-bit ids) of the words of a text, by word, each preceded by ``before``."""

    def __init__(self, bpe: ByteBpe, before: str):
        super().__init__()
        self.bpe, self.before, self.split = bpe, before, regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        encoded = []
        for piece in self.split.findall(self.before + word):
            known = self.pieces.get(piece)
            if known is None:
                data = piece.encode()
                whole = self.bpe.ranks.get(data)
                ids = [whole] if whole is not None else PrefixTable(self.bpe, data).tokens()
                self.pieces[piece] = known = np.array(ids, "<u4").tobytes()
            encoded.append(known)
        for full in (self, self.pieces):
            if len(full) > CACHED_WORDS:
                full.clear()
        self[word] = found = b"".join(encoded)
        return found


class TextEncoder:
    """Encode whole texts; each match of the split pattern is encoded by itself."""

    # A space with white space on both sides is the one place where cutting before a space may
    # part what the split pattern keeps together.
    _wide = re.compile(r"\s \s")

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.first, self.later = bpe, WordEncoder(bpe, ""), WordEncoder(bpe, " ")

    def encode(self, text: str) -> bytes:
        if self._wide.search(text):
            return self.first.__missing__(text) if len(text) < 100 else self._long(text)
        head, *words = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, words))

    def _long(self, text: str) -> bytes:
        """Texts with wide gaps: the split pattern runs over the whole text, its matches are encoded by word."""
        later, first = self.later, self.first
        return b"".join([later[x[1:]] if x[0] == " " and len(x) > 1 and not x.isspace() else first[x]
                         for x in first.split.findall(text)])


class Decoder:
    """Turn ids back into bytes, a whole batch at a time."""

    def __init__(self, bpe: ByteBpe):
        size = max(bpe.token) + 1
        tokens = [bpe.token.get(i, b"") for i in range(size)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(encoded), "<u4")
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], lengths)
        data = self.bytes[places].tobytes()
        cuts = ends[np.concatenate(([0], np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)))]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


_CODERS: dict[str, tuple[TextEncoder, Decoder]] = {}


def worker_coders(name: str) -> tuple[TextEncoder, Decoder]:
    """This worker process's encoder and decoder for a rank file shipped with the job."""
    if name not in _CODERS:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)))
        _CODERS[name] = TextEncoder(bpe), Decoder(bpe)
    return _CODERS[name]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode ``text`` of every row: ``doc_id``, ``ids`` (little-endian 32-bit), and ``decoded`` bytes.

    A null or empty text has no ids. Rows are independent: repeated rows give
    repeated results, an empty table gives none, and other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = worker_coders(name)
        for batch in pieces(batches):
            ids = [encoder.encode(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoder.decode(ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def encoded_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_documents(spark, root), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
