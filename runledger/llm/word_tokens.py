"""Token ids of many texts at once, for BPE vocabularies that mark where a word ends.

Such a tokenizer drops white space and encodes every word on its own. So the
distinct words of a batch are found first, cut into the pieces that the
tokenizer's own pattern gives, and each distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.text_arrays import pieces

BATCH_BYTES = 4 << 20
# Pieces encoded in one call of the tokenizer.
CALL_PIECES = 500
# Words of these characters are the same in every normal form and have one lower-case letter for each capital
# (Latin without the dotted capital I, and Cyrillic); all other words go through the whole tokenizer.
PLAIN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17E}\x{400}-\x{45F}]+$"


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Join and cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    held, size = [], 0
    for batch in pieces(batches, column, most):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column(column))).as_py() or 0
        if size >= most or sum(x.num_rows for x in held) >= most >> 8:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def take_runs(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[i]:offsets[i + 1]]`` for every ``i`` of ``which``, joined, and their offsets."""
    sizes = np.diff(offsets)[which]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    place = np.int32 if max(ends[-1], len(values)) < 2 ** 31 else np.int64
    return values[np.arange(ends[-1], dtype=place) + np.repeat((offsets[:-1][which] - ends[:-1]).astype(place), sizes)], ends


def binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A column whose cells are the given numbers of bytes of ``values``, one after another."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


class WordTokens:
    """Encodes whole columns of text with the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        suffix = parts["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path} does not mark the ends of words")
        self.pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        closing = [i for token, i in parts["model"]["vocab"].items() if token.endswith(suffix)]
        self.closes = np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
        self.closes[closing] = True
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        # The same vocabulary for pieces that are already normalised and cut.
        self.bare = Tokenizer.from_file(path)
        self.bare.encode_special_tokens = True
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's first one (n+1); a null text has none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids, offsets = self.word_ids(words.dictionary)
        ids, offsets = take_runs(ids, offsets, words.indices.to_numpy())
        first = split.offsets.to_numpy()
        return ids, offsets[first - first[0]]

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(words, PLAIN)
        lower = pc.utf8_lower(words.filter(plain))
        mixed = pc.invert(pc.utf8_is_alpha(lower))  # words of letters alone are one piece
        spaced = pc.replace_substring_regex(lower.filter(mixed), f"({self.pattern})", r"\1 ")
        cut = pc.split_pattern(pc.replace_with_mask(lower, mixed, pc.utf8_rtrim(spaced, " ")), " ")
        piece = cut.flatten().dictionary_encode()
        ids, offsets = take_runs(*self.piece_ids(piece.dictionary), piece.indices.to_numpy())
        offsets = offsets[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        others = self.whole.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [np.array(x.ids, np.uint32) for x in others]
        # Plain words come first in the joined table, the others behind them.
        ids = np.concatenate([ids, *others])
        offsets = np.concatenate((offsets, offsets[-1] + np.cumsum([len(x) for x in others], dtype=np.int64)))
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        return take_runs(ids, offsets, place)

    def piece_ids(self, pieces_: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(pieces_):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        cuts = np.append(np.arange(0, len(pieces_), CALL_PIECES), len(pieces_))
        calls = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pieces_)
        calls = pc.binary_join(calls, pa.scalar(" ", pieces_.type)).to_pylist()
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in
                              self.bare.encode_batch_fast(calls, add_special_tokens=False)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(pieces_):
            raise ValueError("the tokenizer does not close every piece with one word end")
        return ids, np.concatenate(([0], ends))


_TOKENIZERS: dict[str, WordTokens] = {}


def with_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Replace ``text`` by ``ids``: the text's token ids and then ``end_id``, as little-endian 32-bit integers.

    A null or empty text has only the closing id.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, others = os.path.basename(tokenizer_path), [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _TOKENIZERS:
            _TOKENIZERS[name] = WordTokens(SparkFiles.get(name))
        for batch in text_batches(batches):
            ids, first = _TOKENIZERS[name].encode(batch.column("text"))
            closed = np.insert(ids, first[1:], end_id).astype("<u4")
            column = binary_column(closed, 4 * (np.diff(first) + 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), column], [*others, "ids"])
        pa.default_memory_pool().release_unused()  # the worker lives on and serves other stages

    schema = T.StructType([docs.schema[c] for c in others]).add("ids", "binary")
    return docs.select(*[F.col(f"`{c}`") for c in others], "text").mapInArrow(encode, schema)
