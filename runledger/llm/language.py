"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams. The labelled sample of
each language is clustered, so that lists, shouting or short notes in a
language need not resemble its average text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import read_documents
from runledger.llm.text_arrays import pieces, utf8

FEATURES = 4096
# The bound on the labelled texts per language that centroids are fitted on (expected number).
SAMPLE = 250
CENTROIDS = 4
BATCH_BYTES = 1 << 18
UNKNOWN = "und"
LETTER = r"\p{L}"

# Letters and all bytes of non-ASCII characters stay, anything else becomes a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each (lower-cased) text; runs of other characters count as one space."""
    data, offsets = utf8(column)
    letters = _LETTERS[data]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (row[1:] != row[:-1])
    letters, row = letters[keep], row[keep]
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    feature = (code * np.uint32(2654435761)) >> np.uint32(32 - (FEATURES - 1).bit_length())
    inside = row[:-2] == row[2:]
    places = row[:-2][inside] * FEATURES + feature[inside]
    return np.bincount(places, minlength=len(column) * FEATURES).reshape(-1, FEATURES).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from points far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                                 for i in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid's language, its cosine, and whether the text is too far from it."""
        likeness = unit(np.log1p(counts) * self.weights) @ self.centroids.T
        nearest = likeness.argmax(axis=1)
        score = np.clip(likeness[np.arange(len(counts)), nearest], 0, 1)
        return self.owner[nearest], score, score < self.least[nearest]


def prepared(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(*columns, F.lower(F.coalesce("text", F.lit(""))).alias("text"))


def fit(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without a label or without letters are ignored.

    Trigram weights come from all rows. Centroids come from about ``sample``
    rows per language, picked by a hash of ``doc_id``. A text is rejected
    when its cosine is under half the lowest one among the language's sample.
    Without any labelled text the model knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in pieces(batches, most=BATCH_BYTES):
            total += (trigram_counts(batch.column("text")) > 0).sum(axis=0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(rows, total))],
                                         ["feature", "docs"])

    found = (prepared(labelled).mapInArrow(present, "feature long, docs long")
             .groupBy("feature").agg(F.sum("docs").alias("docs")).orderBy("feature").toPandas()["docs"].to_numpy())
    if not len(found) or not found[0]:
        return LanguageModel([], *[np.zeros(0, np.float32)] * 4)
    weights = np.log((1 + found[0]) / (1 + found[1:])).astype(np.float32) + 1

    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=BATCH_BYTES):
            rows = unit(np.log1p(trigram_counts(batch.column("text"))) * weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "vector"])

    rows = (prepared(labelled.where(chosen), "lang").mapInArrow(vectors, "lang string, vector binary")
            .orderBy("lang", "vector").toPandas())
    languages, owner, centres, least = sorted(rows["lang"].unique()), [], [], []
    for i, lang in enumerate(languages):
        own = np.stack([np.frombuffer(v, np.float16) for v in rows["vector"][rows["lang"] == lang]]).astype(np.float32)
        found_centres = cluster(own, centroids)
        owner += [i] * len(found_centres)
        least += [(own @ found_centres.T).max(axis=1).min() / 2] * len(found_centres)
        centres.append(found_centres)
    return LanguageModel(languages, np.array(owner), np.vstack(centres), weights, np.array(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine) and ``rejected`` to every row; columns of these names are replaced.

    A null text or one without any letter is ``und``, scores 0 and is rejected.
    A model that knows no language calls every text ``und`` and rejects no other.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            found = [model.predict(trigram_counts(x.column("text"))) for x in pieces([batch], most=BATCH_BYTES)]
            owner, score, far = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"lang_pred": np.array(model.languages, object)[owner], "score": score.astype(float),
                                "rejected": far})

    written = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": ~written})
    found = docs.drop("lang_pred", "score", "rejected").withColumn(
        "found", nearest(F.lower(F.coalesce("text", F.lit("")))))
    return (found.withColumn("lang_pred", F.when(written, F.col("found.lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(written, F.col("found.score")).otherwise(0.0))
            .withColumn("rejected", ~written | F.col("found.rejected")).drop("found"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from the labels of four fifths of them."""
    docs = read_documents(spark, root)
    model = fit(docs.where(~held_out(5, 0)))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected")
