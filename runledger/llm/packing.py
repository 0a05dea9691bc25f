"""Packing tokenised documents into fixed windows with a controlled mixture of sources.

Every source is a queue of its documents' tokens. Each window is a round in
which a queue earns tokens by its target share, serves whole tokens and
carries what it is still owed into the next window. The state of all queues
after any number of windows follows from their sizes and shares alone, so
tasks cut their own documents without waiting for earlier windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.storage import read_documents, stage
from runledger.llm.word_tokens import with_ids

WINDOW = 4096
END_ID = 2


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text, closed by ``end_id``: ``doc_id``, ``source``, ``ids``.

    A null text counts as empty and has only the closing id. The tokenizer
    must drop white space and mark where words end.
    """
    return with_ids(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text"),
                    tokenizer_path, end_id)


class Mixture:
    """How many tokens each queue has served once a number of windows is full.

    Token ``x`` of a queue with share ``w`` is due at time ``(x + phase) / w``,
    and windows take tokens as they fall due. So after every window each queue
    has served its share to within a token, until it runs dry and the others
    share what it leaves.
    """

    def __init__(self, sizes: list[int], shares: list[float], window: int):
        self.sizes = np.array(sizes, np.int64)
        self.shares = np.array(shares, np.float64) / sum(shares)
        self.phase = (np.arange(len(sizes)) + 1) / (len(sizes) + 1)
        self.window = window

    def due(self, time: np.ndarray) -> np.ndarray:
        """Tokens due before each time, by queue."""
        return np.clip(np.ceil(time[:, None] * self.shares - self.phase), 0, self.sizes).astype(np.int64)

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens served in the first ``windows`` windows, by queue."""
        goal = np.minimum(windows * self.window, self.sizes.sum())
        low = np.zeros(len(goal))
        high = np.full(len(goal), ((self.sizes + 2) / self.shares).max())
        for _ in range(200):
            middle = (low + high) / 2
            if ((middle <= low) | (middle >= high)).all():
                break
            over = self.due(middle).sum(axis=1) > goal
            low, high = np.where(over, low, middle), np.where(over, middle, high)
        done = self.due(low)
        tied = self.due(high) - done  # tokens due at the very same time go by the order of the queues
        ahead = np.cumsum(tied, axis=1) - tied
        rest = (goal - done.sum(axis=1))[:, None]
        full = self.due(high).sum(axis=1) <= goal
        return np.where(full[:, None], done + tied, done + np.clip(rest - ahead, 0, tied))

    def window_of(self, queue: int, token: int) -> int:
        """The window that token is served in, give or take one."""
        return int(self.due(np.array([(token + self.phase[queue]) / self.shares[queue]])).sum()) // self.window


def pack(tokens: DataFrame, window: int = WINDOW, targets: dict[str, float] | None = None) -> DataFrame:
    """Cut documents into pieces that fill windows of ``window`` tokens to the target mixture.

    ``tokens`` has ``doc_id``, ``source`` and ``ids``. ``targets`` gives each
    source's share of a window; without it each source has its share of all
    tokens, so that all last to the end. Every token lands in exactly one
    piece; only the last window may be short. Returns ``doc_id``, ``source``,
    ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Documents without ids give no piece. The number of sources
    must fit in memory, not that of documents.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), {}
        for batch in batches:
            at = []
            counts = np.diff(np.frombuffer(batch.column("ids").cast(pa.large_binary()).buffers()[1], np.int64)[
                batch.column("ids").offset:][:batch.num_rows + 1]) // 4
            for source, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                at.append(before.get(source, 0))
                before[source] = at[-1] + n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(at, pa.int64()),
                 pa.array([part] * batch.num_rows, pa.int32())], [*batch.schema.names, "n", "at", "part"])

    columns = "doc_id long, source string, ids binary"
    queued = stage(tokens.select("doc_id", "source", "ids").mapInArrow(place, f"{columns}, n long, at long, part int"),
                   "token-queues")
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(queued.groupBy("source", "part").agg(F.sum("n").alias("served"))
                  .withColumn("ahead", F.coalesce(F.sum("served").over(ahead), F.lit(0))), "queue-parts")
    sizes = {r["source"]: r["size"] for r in parts.groupBy("source").agg(F.sum("served").alias("size")).collect()
             if r["size"]}
    names = sorted(sizes)
    shares = [targets.get(x, 0) if targets else sizes[x] for x in names]
    least = min((s for s in shares if s > 0), default=1)
    mixture = Mixture([sizes[x] for x in names], [s or least * 1e-6 for s in shares], window) if names else None
    queues = {x: i for i, x in enumerate(names)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield cut_batch(batch, mixture, queues)

    placed = queued.join(parts.select("source", "part", "ahead"), ["source", "part"])
    return placed.select("doc_id", "source", "ids", "n", (F.col("at") + F.col("ahead")).alias("at")).mapInArrow(
        cut, f"{columns}, start long, length long, doc_tokens long, sequence_id long, offset long")


def cut_batch(batch: pa.RecordBatch, mixture: Mixture, queues: dict[str, int]) -> pa.RecordBatch:
    """Cut each document where its queue passes from one window to the next."""
    sources = batch.column("source").to_pylist()
    counts, at = batch.column("n").to_numpy(), batch.column("at").to_numpy()
    ids = batch.column("ids").to_pylist()
    rows: list[list] = [[] for _ in range(8)]
    groups: dict[str, list[int]] = {}
    for i, source in enumerate(sources):
        if counts[i]:
            groups.setdefault(source, []).append(i)
    for source, members in groups.items():
        queue, members = queues[source], np.array(members)
        spans = np.stack((at[members], at[members] + counts[members]))
        first = max(0, mixture.window_of(queue, int(spans[0].min())) - 1)
        last = mixture.window_of(queue, int(spans[1].max())) + 2
        served = mixture.served(np.arange(first, last + 1))
        own, base = served[:, queue], np.diff(served[:, :queue].sum(axis=1))
        opened = np.searchsorted(own, spans[0], "right") - 1
        closed = np.searchsorted(own, spans[1] - 1, "right") - 1
        for i, begin, end, a, b in zip(members.tolist(), *spans.tolist(), opened.tolist(), closed.tolist()):
            for w in range(a, b + 1):
                start, stop = max(begin, int(own[w])), min(end, int(own[w + 1]))
                if start < stop:
                    for column, value in zip(rows, (i, ids[i][4 * (start - begin):4 * (stop - begin)], start - begin,
                                                    stop - start, end - begin, first + w,
                                                    int(base[w]) + start - int(own[w]), source)):
                        column.append(value)
    which, data, *numbers, names = rows
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(which, pa.int64())), pa.array(names, pa.string()),
         pa.array(data, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]],
        ["doc_id", "source", "ids", "start", "length", "doc_tokens", "sequence_id", "offset"])


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; one row per piece, with a checksum of its ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(tokenize(read_documents(spark, root), path))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


