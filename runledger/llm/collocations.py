"""Phrases whose words occur together far more often than apart.

Texts are cut where their content says so: a chunk ends wherever two words in
a row hash to a trigger, and reaches over into the next by those two words. So
equal passages give equal chunks wherever they stand. Phrases are counted in
each distinct chunk once and weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.storage import read_documents, stage
from runledger.llm.text_arrays import SubstringHashes, lower_ascii, mix, utf8, word_spans
from runledger.llm.word_tokens import text_batches

LONGEST = 3
# Words of a chunk, on average, before the two it shares with the next.
CHUNK_WORDS = 16
LEAST, TOP = 10, 2000
# A shorter phrase goes if at least this percentage of it lies within one longer phrase.
ABSORBED = 50
BATCH_BYTES = 1 << 20
FILTER_BITS = 1 << 26
# Bytes of the filter that one row brings to the driver.
PAGE_BYTES = 1 << 16

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True


def join_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``sizes`` values from ``starts`` on, which may overlap, joined; and where each begins (n+1)."""
    at = np.concatenate(([0], np.cumsum(sizes)))
    place = np.int32 if max(at[-1], len(values)) < 2 ** 31 else np.int64
    index = np.repeat((starts - at[:-1]).astype(place), sizes)
    index += np.arange(at[-1], dtype=place)
    return values[index], at


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``values[start:end]``."""
    joined, at = join_runs(values, starts, ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(joined)])


def merged(langs: pa.Array, strings: pa.Array, n: np.ndarray, name: str) -> Iterator[pa.RecordBatch]:
    """Equal strings of a language as one row, with the sum of ``n``."""
    table = pa.table({"lang": langs, name: strings, "n": n}).group_by(["lang", name], use_threads=False)
    found = table.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["lang", name, "n"])
    yield from found.cast(pa.schema([("lang", pa.string()), (name, pa.string()), ("n", pa.int64())])).to_batches(1 << 16)


def parse(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk`` and how often it occurs, ``n``.

    A chunk is a string of words with a space between them. One that goes on
    into the next chunk ends with a space, and its last two words start it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most=BATCH_BYTES):
            data, offsets = utf8(batch.column("text"))
            breaks = _BREAKS[data]
            data = np.where(breaks, np.uint8(10), lower_ascii(data))
            starts, ends, first_word = word_spans(data, offsets)
            if not len(starts):
                continue
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first_word))
            part = np.cumsum(breaks)[starts]
            opens = np.append(True, (np.diff(doc) != 0) | (np.diff(part) != 0))
            last = np.append(np.flatnonzero(opens)[1:], len(opens))[np.cumsum(opens) - 1]  # where each word's part ends
            # All words again, with one space behind each.
            line, place = join_runs(np.append(data, np.uint8(32)), starts, ends - starts + 1)
            line[place[1:] - 1] = 32
            hashes = SubstringHashes(data).of(starts, ends)
            trigger = mix(hashes + mix(np.roll(hashes, -1))) % np.uint64(CHUNK_WORDS) == 0
            begin = np.flatnonzero(opens | (trigger & (np.arange(len(opens)) + LONGEST - 1 <= last)))
            following = np.append(begin[1:], len(opens))
            goes_on = following < last[begin]
            stop = following + goes_on * (LONGEST - 1)
            yield from merged(batch.column("lang").take(pa.array(doc[begin])),
                              spans(line, place[begin], place[stop] - ~goes_on), np.ones(len(begin), np.int64), "chunk")
        pa.default_memory_pool().release_unused()  # the worker lives on and serves other stages

    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    return (docs.select(lang, "text").mapInArrow(cut, "lang string, chunk string, n long")
            .groupBy("lang", "chunk").agg(F.sum("n").alias("n")))


def places(column: pa.Array) -> np.ndarray:
    """The bit of the filter that each phrase sets."""
    data, offsets = utf8(column)
    return (SubstringHashes(data).of(offsets[:-1], offsets[1:]) % np.uint64(FILTER_BITS)).astype(np.int64)


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size, as bytes, that holds all ``phrases``."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places(batch.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array(1 << (at & 7))], ["byte", "bits"])

    def fill(marked: pa.Table) -> pa.Table:
        at = marked.column("byte").to_numpy()
        page = np.zeros(PAGE_BYTES, np.uint8)
        page[at % PAGE_BYTES] = marked.column("bits").to_numpy()
        return pa.table({"page": [int(at[0]) // PAGE_BYTES], "bits": [page.tobytes()]})

    marked = phrases.select("phrase").mapInArrow(mark, "byte long, bits long").groupBy("byte").agg(
        F.bit_or("bits").alias("bits"))  # at most one row a byte of the filter
    pages = marked.groupBy(F.expr(f"byte div {PAGE_BYTES}")).applyInArrow(fill, "page long, bits binary")
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for page, filled in pages.collect():
        bits[page * PAGE_BYTES:(page + 1) * PAGE_BYTES] = np.frombuffer(filled, np.uint8)
    return bits


def count_windows(chunks: DataFrame, lengths: range, least: int, seen: np.ndarray | None = None) -> DataFrame:
    """Count all phrases of the given ``lengths``; with ``seen``, only those whose two parts of one word less it holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "chunk", BATCH_BYTES):
            data, offsets = utf8(batch.column("chunk"))
            starts, ends, first = word_spans(data, offsets)
            chunk = np.repeat(np.arange(batch.num_rows), np.diff(first))
            # Phrases that start in the words shared with the next chunk are counted there.
            stop = first[1:] - (data[offsets[1:] - 1] == 32) * (LONGEST - 1)
            n, word = batch.column("n").to_numpy(), np.arange(len(starts))
            for words in lengths:
                if not words:
                    yield from merged(batch.column("lang"), pa.array([""] * len(n), pa.large_string()),
                                      n * (stop - first[:-1]), "phrase")
                    continue
                at = np.flatnonzero((word < stop[chunk]) & (word + words <= first[1:][chunk]))
                if seen is not None:
                    hashes = SubstringHashes(data)
                    for skip in (0, 1):
                        bit = hashes.of(starts[at + skip], ends[at + skip + words - 2]) % np.uint64(FILTER_BITS)
                        at = at[seen[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0]
                yield from merged(batch.column("lang").take(pa.array(chunk[at])),
                                  spans(data, starts[at], ends[at + words - 1]), n[chunk[at]], "phrase")
        pa.default_memory_pool().release_unused()

    return (chunks.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == "")))


def count_phrases(chunks: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and its count ``a`` where that is at least ``least``, from one word to three.

    The empty phrase stands for every word and has their number. The longest
    phrases come last: one can only be frequent if both its shorter parts are.
    A filter of fixed size holds those; where it is full it lets more phrases
    through to be counted, but never loses one.
    """
    short = stage(count_windows(chunks, range(LONGEST), least), "short-phrases")
    parts = short.where(F.size(F.split("phrase", " ")) == LONGEST - 1)
    return short.unionByName(count_windows(chunks, range(LONGEST, LONGEST + 1), least, filter_of(parts)))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The phrases of two and three words that stick together most, by language.

    ``docs`` has ``text`` (null counts as empty) and ``lang`` (null: ``und``).
    Only A-Z are lower-cased; punctuation and line ends part phrases. A phrase
    that occurs ``a`` times, at least ``least``, and whose two parts occur ``l``
    and ``r`` times scores a million times a*a / (l*r), rounded down, for the cut
    that gives the lowest score. Phrases half of whose uses lie in one longer
    phrase are dropped. Returns the ``top`` of each language: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``;
    ties go by count, then by phrase. Texts without words give no rows.
    """
    counts = stage(count_phrases(stage(parse(docs), "text-chunks"), least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1)

    def part(start, size):
        return F.concat_ws(" ", F.slice(words, start, size))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size(words) - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr(
        "CAST(a AS decimal(19,0)) * a * 1000000BD div (CAST(l AS decimal(19,0)) * r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.size(words) > 2).withColumn(
        "size", F.explode(F.sequence(F.lit(2), F.size(words) - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("size") + 1)))
    inside = longer.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * ABSORBED, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                           "n", "cut.score")


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the corpus."""
    return collocations(read_documents(spark, root))
