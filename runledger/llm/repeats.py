"""Removing long strings that already occur earlier in the corpus.

Every string of the minimum length is filed under the smallest hash among its
32-byte pieces, so equal strings always meet, and most text, which occurs only
once, is never moved. Where different surroundings share such a piece, their
bytes are joined into one block and a Burrows-Wheeler transform finds the
strings they have in common: prefixes grow by one byte at a time, breadth
first, from shorter to longer, and stop at the minimum length. A piece with
very many surroundings, as at the edges of a passage that countless documents
quote, is too large for one block; its strings are filed once more, each under
the hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.storage import read_documents, stage
from runledger.llm.text_arrays import SubstringHashes, pieces, utf8

LENGTH = 100
PIECE = 32
BLOCK_BYTES = 1 << 19
# A piece with more surroundings than this is not joined into a block.
MOST_SPANS = 1000
# Bytes of surroundings whose strings are filed one by one in one step.
STRING_BYTES = 1 << 19
# Ends each surrounding in a block; no UTF-8 text holds this byte.
BORDER = 255


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def prefix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes sorted by their first ``length`` bytes, and where the first 8 bytes change."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    words, have = key, 8
    while True:
        order = np.argsort(key)
        if have >= length:
            return order, np.flatnonzero(np.append(True, np.diff(words[order]) != 0))
        rank = np.zeros(n + length, np.uint64)
        rank[order] = np.cumsum(np.append(1, np.diff(key[order]) != 0)).astype(np.uint64)
        step = min(have, length - have)
        key = (rank[:n] << np.uint64(32)) | rank[step:step + n]
        have += step


def common_prefix_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffix starts, and the first row of every group whose suffixes share ``length`` bytes.

    A row starts a group once some string shorter than ``length`` is found to
    end there. Extending an interval of rows by the bytes before it gives the
    intervals of strings one byte longer; only those whose end is news go on.
    """
    order, first = prefix_order(data, length)
    n = len(data)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)  # the row of the suffix that is one byte longer
    moved[by_byte] = np.arange(n)
    change = np.diff(before[by_byte]) != 0
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1]] = np.where(change, n, by_byte[1:])
    preceding[by_byte[1:]] = np.where(change, -1, by_byte[:-1])
    ended = np.zeros(n + 1, bool)
    ended[first] = ended[n] = True
    low, high = first, np.append(first[1:], n)
    for _ in range(min(8, length), length):
        size = high - low
        rows = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        rows = rows[before[rows] != BORDER]
        at = np.searchsorted(low, rows, "right") - 1
        starts = np.sort(moved[rows[preceding[rows] < low[at]]])
        ends = np.sort(moved[rows[following[rows] >= high[at]]]) + 1
        news = ~ended[ends]
        low, high = starts[news], ends[news]
        if not len(low):
            break
        ended[high] = True
    return order, np.flatnonzero(ended[:n])


def anchored(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Runs of neighbouring strings that are filed under the same piece, with a hash of the bytes they span.

    A run whose span occurred before within the batch is known to repeat; it
    has no ``span`` and goes anywhere.
    """
    data, offsets = utf8(batch.column("text"))
    hashes = SubstringHashes(data)
    at_piece = hashes.windows(PIECE)
    # The lowest bits give way to the position, so that of equal pieces in one string the first is chosen.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    ranked = (at_piece & ~low) | np.arange(len(at_piece), dtype=np.uint64)
    filed = sliding_minimum(ranked, length - PIECE + 1) & low if len(data) >= length else np.zeros(0, np.uint64)
    n = len(filed)
    inside = np.zeros(len(data) + 2, np.int32)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:n]) > 0
    cuts = np.flatnonzero(np.append(True, (filed[1:] != filed[:-1]) | (inside[1:] != inside[:-1]))[:n])
    cuts = np.union1d(cuts, offsets[:-1][long]) if n else cuts
    ends = np.append(cuts[1:], n)
    begin, end = cuts[inside[cuts]], ends[inside[cuts]]
    doc = np.searchsorted(offsets, begin, "right") - 1
    ids, start = batch.column("doc_id").to_numpy()[doc], begin - offsets[doc]
    span, piece = hashes.of(begin, end + length - 1).view(np.int64), at_piece[filed[begin].astype(np.int64)].view(np.int64)
    return filed_runs(piece, span, ids, start, end - begin)


def every_string(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Each string of the batch's surroundings as a run of one, filed under the hash of its bytes."""
    data, offsets = utf8(batch.column("bytes"))
    run, ids, start = (batch.column(c).to_numpy().astype(np.int64) for c in ("run", "doc_id", "start"))
    place = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
    span = SubstringHashes(data).windows(length)[np.repeat(offsets[:-1], run) + place].view(np.int64)
    return filed_runs(span, span, np.repeat(ids, run), np.repeat(start, run) + place, np.ones(len(span), np.int64))


def filed_runs(piece: np.ndarray, span: np.ndarray, ids: np.ndarray, start: np.ndarray,
               run: np.ndarray) -> pa.RecordBatch:
    """Runs as a batch; those whose span occurred before within it lose their ``span`` and go anywhere."""
    order = np.lexsort((start, ids, span))
    new = np.append(True, np.diff(span[order]) != 0)[:len(order)]
    repeated = np.zeros(len(order), bool)
    lead = order[new][np.cumsum(new) - 1] if len(order) else order
    repeated[order] = (ids[order] != ids[lead]) | (start[order] != start[lead])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(repeated, ids, piece)), pa.array(span, mask=repeated), pa.array(ids),
         pa.array(start.astype(np.int32)), pa.array(run.astype(np.int32))],
        ["piece", "span", "doc_id", "start", "run"])


def settle_equal_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep what repeats: later runs with an equal span, and one run of each span where a piece has several.

    ``spans`` is the number of spans of the piece for the latter, whose
    strings are still to be compared, and 0 for the former.
    """
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held)
    done = rows.filter(pc.is_null(rows["span"])).combine_chunks()
    rows = rows.filter(pc.is_valid(rows["span"]))
    piece, span, ids, start, run = (rows[c].to_numpy() for c in ("piece", "span", "doc_id", "start", "run"))
    order = np.lexsort((start, ids, span, piece))
    piece, span, ids, start, run = (x[order] for x in (piece, span, ids, start, run))
    n = len(piece)
    new_piece = np.append(True, piece[1:] != piece[:-1])[:n]
    new_span = new_piece | np.append(True, span[1:] != span[:-1])[:n]
    lead = np.flatnonzero(new_span)[np.cumsum(new_span) - 1]
    later = (ids != ids[lead]) | (start != start[lead])
    spans = np.add.reduceat(new_span.astype(int), np.flatnonzero(new_piece)) if n else np.zeros(0, int)
    spans = np.where(new_span, spans[np.cumsum(new_piece) - 1], 0)
    spans[spans == 1] = 0
    keep = later | (spans > 0)
    names = ["piece", "doc_id", "start", "run", "spans"]
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (piece, ids, start, run, spans)], names)
    for batch in done.to_batches():
        none = pa.array(np.zeros(len(batch), np.int64))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:4]), none], names)


def repeats_in_block(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of strings that start earlier in another of the block's surroundings."""
    rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
    data = np.frombuffer(b"".join(x + b"\xff" for x in rows["bytes"]), np.uint8)
    sizes = rows["run"].to_numpy(np.int64)
    begin = np.cumsum(sizes + length) - sizes - length
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.repeat(begin, sizes) + place
    order, first = common_prefix_groups(data, length)
    earliest = np.minimum.reduceat(np.where(np.isin(np.arange(len(data)), starts)[order], order, len(data)), first)
    group = np.empty(len(data), np.int64)
    group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(data))))
    again = earliest[group[starts]] < starts
    row = np.repeat(np.arange(len(rows)), sizes)[again]
    at = place[again] + rows["start"].to_numpy()[row]
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[:len(at)])
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[new]], "start": at[new],
                         "run": np.diff(np.append(new, len(at)))})


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of string starts (``doc_id``, ``start``, ``run``) whose ``length`` bytes also start earlier."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield anchored(batch, length)

    def file_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "bytes", STRING_BYTES):
            yield every_string(batch, length)

    def settled(filed: DataFrame) -> DataFrame:
        return filed.repartition("piece").mapInArrow(
            settle_equal_spans, "piece long, doc_id long, start int, run int, spans long")

    columns = "piece long, span long, doc_id long, start int, run int"
    found = stage(settled(docs.select("doc_id", "text").mapInArrow(file, columns)), "repeat-runs")
    asked = found.where("spans > 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("piece", "start", "run", "spans")).alias("asked"))
    around = stage(docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(asked, "doc_id").select(
        "doc_id", "data", F.inline("asked")).select(
        "doc_id", "piece", "start", "run", "spans",
        F.substring("data", F.col("start") + 1, F.col("run") + length - 1).alias("bytes")), "repeat-surroundings")
    few = around.where(F.col("spans") <= MOST_SPANS)
    size = few.agg(F.sum(F.col("run") + length)).first()[0] or 0
    block = F.pmod(F.xxhash64("piece"), F.lit(size // BLOCK_BYTES + 1))
    shared = few.groupBy(block).applyInPandas(lambda rows: repeats_in_block(rows, length),
                                              "doc_id long, start int, run int")
    common = settled(around.where(F.col("spans") > MOST_SPANS).mapInArrow(file_strings, columns))
    return found.where("spans = 0").union(common).select("doc_id", "start", "run").union(shared)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a row with a smaller ``doc_id``, or before in the same
    text. Strings are judged on the texts as given, as UTF-8 bytes; null counts
    as empty. Returns ``doc_id``, ``kept`` (the bytes left), ``n_bytes``,
    ``n_removed`` and ``n_spans``. Rows repeated with the same id count as one
    text and get the same result.
    """
    spans = repeated_runs(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("run") + length - 1).alias("stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
                for start, stop in sorted((x["start"], x["stop"]) for x in found or ()):
                    runs += start > at or not removed
                    if start > at:
                        kept.append(data[at:start])
                    removed += max(0, stop - max(at, start))
                    at = max(at, stop)
                rows.append((doc, b"".join(kept) + data[at:], len(data), removed, runs))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), *[pa.int64()] * 3))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


@F.pandas_udf(T.StringType())
def whole_characters(texts: pd.Series) -> pd.Series:
    """UTF-8 text without the remains of characters that were cut in half."""
    return texts.map(lambda x: None if x is None else bytes(x).decode("utf-8", "ignore"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
