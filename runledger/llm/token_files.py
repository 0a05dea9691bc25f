"""Token ids of a corpus as compact binary files, and reading them back.

Ids are replaced by their rank in order of frequency, so that the most common
256 take one byte, the next 65,280 two, and so on. A file is a series of blocks:

    3 x int64   number of documents, of control bytes and of data bytes
    int64 each  ids of the documents
    int64 each  their numbers of tokens
    bytes       control: two bits for each rank, its number of bytes less one; every document starts a new byte
    bytes       data: the bytes of all ranks, lowest first, without leading zeros
    newline

All numbers are little-endian. ``<path>/tokens`` holds the files, in ascending
order of document ids; ``<path>/ranks`` says which id each rank stands for, and
``<path>/files`` how many tokens come before each file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.storage import read_documents, stage
from runledger.llm.text_arrays import pieces, utf8
from runledger.llm.word_tokens import binary_column, with_ids
from runledger.session import fresh_location

END_ID = 1
# Data bytes that a block is closed after, and blocks of a file.
BLOCK_BYTES = 1 << 20
FILE_BLOCKS = 16

# Number of bytes of each of the four ranks that a control byte describes.
_LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def slots(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Place of every rank among the two-bit codes, and the number of control bytes."""
    control = (counts + 3) // 4
    lead = 4 * (np.cumsum(control) - control) - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(lead, counts), int(control.sum())


def encode(counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of documents whose ``ranks`` stand in turn, and the data bytes of each document."""
    lengths = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    place, size = slots(counts)
    codes = np.zeros(4 * size, np.uint8)
    codes[place] = lengths - 1
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
    return codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8), data, np.diff(ends)


def block_of(doc_ids: list[int], counts: list[int], control: list[bytes], data: list[bytes]) -> bytes:
    """One block of the format above, without its newline."""
    sizes = np.array([len(counts), sum(map(len, control)), sum(map(len, data))])
    return b"".join([*(np.array(x, "<i8").tobytes() for x in (sizes, doc_ids, counts)), *control, *data])


def blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, numbers of tokens, control and data bytes of each block of a file."""
    at = 0
    while at < len(content):
        docs, control, data = np.frombuffer(content, "<i8", 3, at).tolist()
        at += 24
        numbers = np.frombuffer(content, "<i8", 2 * docs, at)
        at += 16 * docs
        coded = np.frombuffer(content, np.uint8, control + data, at)
        at += control + data + 1
        yield numbers[:docs], numbers[docs:], coded[:control], coded[control:]


def decode_block(counts: np.ndarray, control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks of all documents of a block."""
    lengths = _LENGTHS[control].reshape(-1)[slots(counts)[0]]
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    whole = padded[start] | padded[start + 1] << 8 | padded[start + 2] << 16 | padded[start + 3] << 24
    return whole & _MASKS[lengths]


def ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; ties go to the smaller id. The vocabulary must fit in memory."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for cell in batch.column("ids"):
                found = np.bincount(np.frombuffer(cell.as_buffer(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return found.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write the ids of all documents to a new folder ``path``, in ascending order of ``doc_id``.

    ``tokens`` has ``doc_id`` and ``ids`` (little-endian 32-bit integers) and
    is read several times, so it should be a stored table. A document without
    ids is kept as an empty one; rows with the same ``doc_id`` are all written.
    One document must fit in a row.
    """
    spark = tokens.sparkSession
    order = ids_by_frequency(tokens)
    spark.createDataFrame(pa.table({"rank": np.arange(len(order)), "id": order.astype(np.int64)}).to_pandas(),
                          "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank_of[order] = np.arange(len(order))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "ids", BLOCK_BYTES):
            ids, offsets = utf8(batch.column("ids"))
            counts = np.diff(offsets) // 4
            control, data, size = encode(counts, rank_of[ids.view("<u4")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), binary_column(control, (counts + 3) // 4),
                 binary_column(data, size)], ["doc_id", "n", "control", "data"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                held.append(row)
                size += len(row[3])
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([block_of(*zip(*held))], pa.binary())], ["block"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([block_of(*zip(*held))], pa.binary())], ["block"])

    # Spark's text writer stores a string's bytes as they are and ends each row with the newline of the format.
    (tokens.select("doc_id", "ids").mapInArrow(code, "doc_id long, n long, control binary, data binary")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(join, "block binary")
     .select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/tokens"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                found = [(int(ids[0]), int(counts.sum())) for ids, counts, _, _ in blocks(content.as_buffer())]
                if found:
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file, "first_id": found[0][0], "tokens": sum(n for _, n in found)}])

    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    (stored_files(spark, path).mapInArrow(sizes, "file string, first_id long, tokens long")
     .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/files"))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/tokens").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: ``doc_id``, ``ids``, its ``file``, and the tokens before it there, ``at``."""
    id_of = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                at = 0
                for doc_ids, counts, control, data in blocks(content.as_buffer()):
                    ids = id_of[decode_block(counts, control, data)].astype("<u4")
                    starts = at + np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), binary_column(ids, 4 * counts), pa.array([file] * len(counts), pa.string()),
                         pa.array(starts)], ["doc_id", "ids", "file", "at"])
                    at += len(ids)

    return stored_files(spark, path).mapInArrow(decode, "doc_id long, ids binary, file string, at long")


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the tokens of all documents as binary files, and say what the files hold of each document."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_location(spark, "token-files")
    write_token_files(stage(with_ids(read_documents(spark, root).select("doc_id", "text"), tokenizer, END_ID),
                            "token-ids"), path)
    found = read_token_files(spark, path).select("doc_id", "file", "at", F.crc32("ids").alias("ids_crc32"),
                                                 (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    return found.join(spark.read.parquet(f"{path}/files"), "file").select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
