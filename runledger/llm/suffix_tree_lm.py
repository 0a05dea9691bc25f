"""Language-model scores from a probabilistic suffix tree over words.

A context is the run of words before a word. It is tried once it occurs often
enough in the learning texts, and kept only if what follows it differs enough
from what follows its own suffix. Words and contexts of the whole corpus take
part: the tree lives in hash buckets that blocks of texts send their distinct
contexts to, so it grows with the corpus and no single process holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.language import held_out
from runledger.llm.storage import Rounds, read_documents
from runledger.llm.text_arrays import SubstringHashes, lower_ascii, mix, pieces, utf8, word_spans

# Occurrences in the learning texts from which on a context is tried.
LEAST = 16
# Contexts up to this length are tried even where the shorter one told nothing new.
SURE_DEPTH = 3
# Weight, in tokens, of the shorter context when a context's own counts are smoothed.
PRIOR = 30.0
BLOCK_BYTES = 8 << 20
# The blocks are kept in so many tables. One depth goes through them, and through the contexts, in turns of at least
# ``TURN`` growing positions, so that only a part of what it exchanges is on the disks at once.
SHARES = 3
TURN = 16 << 20
# One more bucket is used for so many growing positions.
BUCKET = 1 << 19
# The symbol that closes every text and also stands before it.
END = np.uint64(0x5851F42D4C957F2D)

# The first columns hold one value a text. The others hold the words that a longer context may still need, in stretches
# of neighbours; ``held`` says how many of them each text has, and ``chance`` belongs to those that still grow.
BLOCK = {"block": "long", "doc_ids": "binary", "learn": "binary", "sizes": "binary", "known": "binary", "base": "binary",
         "score": "binary", "held": "binary", "vocabulary": "binary", "codes": "binary", "opens": "binary",
         "frequent": "binary", "grows": "binary", "chance": "binary", "growing": "long"}
BLOCK_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in BLOCK.items())
# Strings are sent to a bucket as contexts and the words that follow them; ``followers`` says how many each one has.
QUESTIONS = {"bucket": "int", "block": "long", "words": "binary", "n": "binary", "contexts": "binary",
             "followers": "binary", "chance": "binary"}
# Bytes of a word's hash that tell it from the other followers of one context.
FOLLOWER_BYTES = 6


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).view(bool)


def columns(values: np.ndarray) -> bytes:
    """The first byte of every number, then the second ones, and so on: small numbers compress well like this."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def numbers(data: bytes, kind: str) -> np.ndarray:
    """What ``columns`` stored."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def ascending(values: np.ndarray) -> np.ndarray:
    """Places of unsigned 64-bit values in ascending order, equal ones as they stood."""
    low = np.uint64((1 << len(values).bit_length()) - 1)
    # Numbers sort faster than places do, so each value lends its lowest bits to its place.
    packed = np.sort(values & ~low | np.arange(len(values), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    ordered = values[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(values, kind="stable")


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every distinct value, in ascending order, and which of them each value is."""
    order = ascending(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(values)]
    same = np.empty(len(values), np.int64)
    same[order] = np.cumsum(new) - 1
    return order[new], same


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and each text's first word (n+1)."""
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    return SubstringHashes(data).of(starts, ends), first


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts as word codes, many to a row, each between two end symbols."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = TaskContext.get().partitionId() << 32, 0, []

        def block() -> pa.RecordBatch:
            ids, learn, sizes, words = (np.concatenate(x) for x in zip(*held))
            one, codes = distinct(words)
            vocabulary = words[one]
            common = np.argsort(-np.bincount(codes), kind="stable")  # common words get small codes
            codes = np.argsort(common)[codes]
            opens = np.zeros(len(words), bool)
            opens[np.cumsum(sizes + 1) - sizes - 1] = True
            row = {"block": number, "doc_ids": ids.tobytes(), "learn": learn.tobytes(), "sizes": sizes.tobytes(),
                   "score": np.zeros(len(ids)).tobytes(), "held": (sizes + 1).astype("<u4").tobytes(),
                   "vocabulary": vocabulary[common].tobytes(), "codes": columns(codes.astype("<u4")), "opens": bits(opens),
                   "grows": bits(~opens), "growing": int(sizes.sum())}
            return pa.RecordBatch.from_pandas(pd.DataFrame([{name: row.get(name, b"") for name in BLOCK}]),
                                              preserve_index=False)

        for batch in pieces(batches):
            hashes, first = words_of(batch.column("text"))
            held.append((batch.column("doc_id").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False),
                         np.diff(first) + 1, np.insert(hashes, np.repeat(first, 2)[1:-1], END)))
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                number, size, held = number + 1, 0, []
        if held:
            yield block()

    return docs.select("doc_id", "learn", "text").mapInArrow(encode, BLOCK_SCHEMA)


def bucket_of(contexts: np.ndarray, buckets: int) -> np.ndarray:
    return (contexts >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


class Block:
    """One block's texts and the distinct strings (context and next word) that it asks about at one depth.

    ``turn`` limits the strings to those of the buckets from its first number up to its second.
    """

    def __init__(self, row, depth: int, buckets: int, turn: tuple[int, int] | None = None):
        self.held = np.frombuffer(row.held, "<u4").astype(np.int64)
        self.vocabulary, self.codes = np.frombuffer(row.vocabulary, np.uint64), numbers(row.codes, "<u4")
        self.at = np.flatnonzero(flags(row.grows, len(self.codes)))
        self.text = np.repeat(np.arange(len(self.held), dtype=np.int32), self.held)[self.at]
        chance = numbers(row.chance, "<f4")
        if depth:
            words = self.vocabulary[self.codes]
            context = np.zeros(len(self.at), np.uint64)
            for back in range(1, depth + 1):
                context = mix(context * np.uint64(3) + words[self.at - back])
            if turn:
                bucket = bucket_of(context, buckets)
                mine = np.flatnonzero((bucket >= turn[0]) & (bucket < turn[1]))
                self.at, self.text, context = self.at[mine], self.text[mine], context[mine]
                chance = chance if depth == 1 else chance[mine]
            one, self.same = distinct(mix(context * np.uint64(5) + words[self.at]))
            # By context, and so by bucket: each context is sent once for all its strings.
            order = ascending(context[one])
            one = one[order]
            context, self.words = context[one], words[self.at[one]]
            # Before the first context is known, the chance depends on the word alone.
            self.chance = (chance[self.codes[self.at[one]]] if depth == 1 else chance[one]).astype("<f4")
        else:
            self.same, order = self.codes[self.at], ascending(self.vocabulary)
            context = self.words = self.vocabulary[order]
            self.chance = None
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.same = place[self.same]
        self.opens = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(context)])
        self.contexts, self.followers = context[self.opens], np.diff(np.append(self.opens, len(context)))
        self.cuts = np.searchsorted(bucket_of(self.contexts, buckets), np.arange(buckets + 1, dtype=np.uint64))

    def questions(self, number: int, learn: np.ndarray) -> Iterator[tuple]:
        n = np.bincount(self.same[learn[self.text]], minlength=len(self.words)).astype("<u4")
        cuts = np.append(self.opens, len(self.words))[self.cuts]
        for b in np.flatnonzero(np.diff(cuts)):
            part, contexts = slice(cuts[b], cuts[b + 1]), slice(self.cuts[b], self.cuts[b + 1])
            words = columns(self.words[part])
            if self.chance is None:  # single words have neither a context nor a chance yet
                yield b, number, words, columns(n[part]), b"", b"", b""
            else:
                yield (b, number, words[:FOLLOWER_BYTES * len(n[part])], columns(n[part]),
                       self.contexts[contexts].tobytes(), columns(self.followers[contexts].astype("<u4")),
                       columns(self.chance[part]))

    def counts(self, rows: pd.DataFrame) -> np.ndarray:
        """How often each string occurs in all learning texts."""
        return np.concatenate([numbers(x, "<i8") for x in rows.sort_values("bucket")["n"]])

    def answers(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each growing position: is its string frequent, was its context kept, and the chance of its word now."""
        count = self.counts(rows)
        total = np.concatenate([numbers(x, "<i8") for x in rows.sort_values("bucket")["totals"]])
        total = np.repeat(total, self.followers)
        chance = np.where(total > 0, smoothed(count, total, self.chance), self.chance).astype("<f4")
        return (count >= LEAST)[self.same], (total > 0)[self.same], chance[self.same]


def smoothed(count: np.ndarray, total: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of a word after a context, given its chance after the next shorter one."""
    return (count + PRIOR * shorter.astype(float)) / (total + PRIOR)


def ask(blocks: DataFrame, depth: int, buckets: int, turn: tuple[int, int] | None) -> DataFrame:
    def questions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                found = Block(row, depth, buckets, turn).questions(row.block, np.frombuffer(row.learn, bool))
                yield pd.DataFrame(found, columns=list(QUESTIONS))

    needed = blocks.where("growing > 0").select("block", "learn", "held", "vocabulary", "codes", "grows", "chance")
    return needed.mapInPandas(questions, ", ".join(f"{k} {v}" for k, v in QUESTIONS.items()))


def tally(group: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Count a bucket's strings over all learning texts and decide which of its contexts are kept.

    Every block gets back the count of each string it asked about and the
    total of each context, which is 0 if the context is not kept.
    """
    def joined(name: str, kind: str) -> np.ndarray:
        return np.concatenate([numbers(x, kind) for x in group[name]])

    def dealt(values: np.ndarray, sizes: list[int]) -> list[bytes]:
        return [columns(x) for x in np.split(values.astype("<i8"), np.cumsum(sizes)[:-1])]

    n = joined("n", "<u4")
    if depth:
        contexts = np.concatenate([np.frombuffer(x, np.uint64) for x in group["contexts"]])
        followers = joined("followers", "<u4")
        strings = np.concatenate([numbers(x.ljust(len(x) // FOLLOWER_BYTES * 8, b"\0"), "<u8") for x in group["words"]])
        strings = mix(np.repeat(contexts, followers) * np.uint64(5) + strings)
    else:
        strings = joined("words", "<u8")
    one, same = distinct(strings)
    count = np.bincount(same, weights=n)
    counts, totals = dealt(count[same], [len(x) // 4 for x in group["n"]]), b""
    if depth:
        _, which = distinct(contexts)
        context, shorter = np.repeat(which, followers)[one], joined("chance", "<f4")[one]
        total, different = np.bincount(context, weights=count), np.bincount(context, weights=count > 0)
        gain = np.bincount(context, weights=count * np.log(smoothed(count, total[context], shorter) / shorter))
        kept = (total >= LEAST) & (gain > different / 2 * np.log(np.maximum(total, 2)) / 4)
        totals = dealt(np.where(kept, total, 0)[which], [len(x) // 8 for x in group["contexts"]])
    first = np.arange(len(group)) == 0  # the bucket's sums stand in one of its rows
    return pd.DataFrame({
        "block": group["block"].to_numpy(), "bucket": group["bucket"].to_numpy(), "n": counts, "totals": totals,
        "tokens": first * int(count.sum()), "distinct": first * int((count > 0).sum())})


def learn_answers(row, rows: pd.DataFrame, depth: int, buckets: int, cells: int) -> dict:
    """The block after one depth: it holds on to the positions that try a context one word longer, and their contexts.

    All other positions have their final chance, which is added to the score of their text.
    """
    block = Block(row, depth, buckets)
    n, changed = len(block.codes), {}
    opens = flags(row.opens, n)
    starts = np.flatnonzero(opens)
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    grows = np.zeros(n, bool)
    if depth:
        often, told, chance = block.answers(rows)
        # A string nobody asked about can be frequent only if it is so without its first and without its last word.
        frequent = flags(row.frequent, n)
        frequent = frequent & np.append(False, frequent[:-1]) & (place >= depth)
        frequent[block.at] = often
        grows[block.at] = told | (depth < SURE_DEPTH)
    else:
        counts = np.empty(len(block.vocabulary), np.int64)
        counts[ascending(block.vocabulary)] = block.counts(rows)
        by_word = (counts + 1) / cells
        frequent, grows[block.at] = (counts >= LEAST)[block.codes], True
        words = block.codes[block.at]
        first = np.cumsum(block.held - 1) - block.held + 1
        changed = {"known": np.add.reduceat((counts > 0).astype(np.int64)[words], first).tobytes(),
                   "base": np.add.reduceat(np.log10(by_word)[words], first).tobytes()}
        by_word = by_word.astype("<f4")
        chance = by_word[words]
    # The string that ends one position earlier is the longer context; none reaches past the start of its text.
    grows &= np.append(False, frequent[:-1]) & (place > depth)
    on = grows[block.at]
    score = np.frombuffer(row.score) + np.bincount(
        block.text[~on], weights=np.log10(chance[~on].astype(float)), minlength=len(block.held))

    # Later contexts consist of frequent strings that follow each other up to a growing position.
    growing, ends = np.flatnonzero(grows), np.flatnonzero(frequent)
    following = np.searchsorted(growing, ends, "right")
    ends, following = ends[following < len(growing)], following[following < len(growing)]
    gaps = np.cumsum(~frequent)
    ends = ends[gaps[growing[following] - 1] == gaps[ends]]
    covered = np.zeros(n + 1, np.int32)
    covered[ends - depth] += 1
    covered[ends + 1] -= 1
    needed = (np.cumsum(covered[:-1]) > 0) | grows
    keep, before = np.flatnonzero(needed), np.append(0, np.cumsum(needed))
    last = np.cumsum(block.held)
    used = np.bincount(block.codes[keep], minlength=len(block.vocabulary)) > 0
    return changed | {
        "score": score.tobytes(), "held": (before[last] - before[last - block.held]).astype("<u4").tobytes(),
        "vocabulary": block.vocabulary[used].tobytes(),
        "codes": columns((np.cumsum(used) - 1)[block.codes[keep]].astype("<u4")),
        "opens": bits(opens[keep] | (np.diff(keep, prepend=-2) > 1)), "frequent": bits(frequent[keep]),
        "grows": bits(grows[keep]), "chance": columns(chance[on] if depth else by_word[used]),
        "growing": len(growing)}


def together(tables: list[tuple]) -> DataFrame:
    return reduce(DataFrame.unionAll, [blocks for _, blocks, _ in tables])


def in_turns(tables: list[tuple], growing: dict[int, int]) -> list[list[tuple]]:
    """Tables to update at once: as few as hold ``TURN`` growing positions."""
    turns, size = [[]], 0
    for table in tables:
        if size >= TURN:
            turns, size = turns + [[]], 0
        turns[-1].append(table)
        size += sum(growing.get(share, 0) for share in table[0])
    return turns


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text, learning from the rows whose ``learn`` is true.

    ``docs`` has ``doc_id`` (rows repeated with the same id must be equal),
    ``text`` and ``learn``. A null or empty text consists of its end alone.
    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words, add-one) and ``score`` (the tree), both as
    log10 of the text's probability. No learning rows leave every word unknown.
    """
    rounds = Rounds(docs.sparkSession, "language-model")
    share = F.expr(f"pmod(block + shiftright(block, 32), {SHARES})")
    blocks, start = rounds.stage(text_blocks(docs).withColumn("share", share), "share")
    # A bucket holds no more strings than about a block does, however many texts there are.
    most = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count())
    growing = {row[0]: row[1] for row in blocks.groupBy("share").agg(F.sum("growing")).collect()}
    tables = [({i}, blocks.where(F.col("share") == i).drop("share"), f"{start}/share={i}") for i in range(SHARES)]
    depth = tokens = cells = 0
    while depth == 0 or any(growing.values()):
        blocks = together(tables)
        size = sum(growing.values())
        buckets, turns = min(most, 8 + size // BUCKET), max(1, min(SHARES, size // TURN)) if depth else 1
        cuts = [buckets * i // turns for i in range(turns + 1)]
        answered = []
        for turn in zip(cuts, cuts[1:]):
            questions = ask(blocks, depth, buckets, turn if turns > 1 else None)
            answered.append(rounds.stage(questions.groupBy("bucket").applyInPandas(
                lambda group: tally(group, depth), "block long, bucket int, n binary, totals binary, "
                "tokens long, distinct long")))
        found = reduce(DataFrame.unionAll, [answers for answers, _ in answered])
        if depth == 0:
            tokens, different = found.agg(F.sum("tokens"), F.sum("distinct")).first()
            tokens, cells = tokens or 0, (tokens or 0) + (different or 0) + 1

        def update(block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            row = next(block.itertuples())
            return block.assign(**learn_answers(row, rows, depth, buckets, cells)) if row.growing else block

        following = []
        for group in in_turns(tables, growing):
            shares = set().union(*(held for held, _, _ in group))
            after, name = rounds.stage(together(group).groupBy("block").cogroup(
                found.where(share.isin(shares)).groupBy("block")).applyInPandas(update, BLOCK_SCHEMA))
            following.append((shares, after, name))
            rounds.drop(*(old for _, _, old in group))
        rounds.drop(start, *(answers for _, answers in answered))
        tables = following
        growing = {row[0]: row[1] for row in together(tables).groupBy(share).agg(F.sum("growing")).collect()}
        depth += 1

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, np.int64), "n_tokens": np.frombuffer(row.sizes, np.int64),
                    "n_known": np.frombuffer(row.known, np.int64), "train_tokens": tokens,
                    "base_score": np.frombuffer(row.base), "score": np.frombuffer(row.score)})

    return together(tables).mapInPandas(score, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                               "base_score double, score double")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    docs = read_documents(spark, root)
    scored = score_texts(docs.select("doc_id", "text", (~held_out(7, 2)).alias("learn")))
    return scored.withColumn("held_out", held_out(7, 2))
