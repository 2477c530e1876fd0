"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counting n-grams per language on a bounded sample gives a matrix of log-probabilities
with one row per hash bucket and one column per language. It is sent to all workers,
which sum up, for a run of texts at a time, the rows that the texts' n-grams name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# At most so many labelled documents of each language are used for the counts.
SAMPLE_PER_LANGUAGE = 2_000
SMOOTHING = 0.5
# Characters scored at a time; longer texts are scored in parts.
CHARACTERS_AT_ONCE = 1 << 18

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of a text's runs of one, two and three characters, row by row; a run past the end has the last bucket's number plus one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full((3, len(codes)), BUCKETS, np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        hashed = (hashed[: len(codes) - n] ^ codes[n:]) * _FACTORS[n]
        hashed ^= hashed >> np.uint32(15)
        out[n, : len(hashed)] = hashed >> np.uint32(32 - BUCKET_BITS)
    return out


def _folded(text: str | None) -> str:
    return " ".join((text or "").lower().split())


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities: ``table`` has a row per bucket, and one of zeros, and a column per language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability, all languages being equally likely before."""
        folded = [_folded(text) for text in texts]
        sums = np.zeros((len(texts), len(self.languages)))
        run: list[int] = []
        size = 0
        for k, text in enumerate(folded):
            if len(text) > CHARACTERS_AT_ONCE:
                for at in range(0, len(text), CHARACTERS_AT_ONCE):
                    sums[k] += self._sums([text[at : at + CHARACTERS_AT_ONCE]])[0]
            elif text:
                run.append(k)
                size += len(text)
            if run and (size >= CHARACTERS_AT_ONCE or k == len(folded) - 1):
                sums[run] += self._sums([folded[i] for i in run])
                run, size = [], 0
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = sums.argmax(1)
        chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        known = [any(map(str.isalpha, text)) for text in folded]
        return (
            [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)],
            np.where(known, chance, 0.0).tolist(),
        )

    def _sums(self, texts: list[str]) -> np.ndarray:
        """Sums of the log-probabilities of each text's n-grams; no text may be empty."""
        ends = np.cumsum([len(text) for text in texts])
        buckets = ngram_buckets("".join(texts))
        # n-grams that reach into the next text do not count.
        buckets[1:, ends - 1] = BUCKETS
        buckets[2, np.maximum(ends - 2, 0)] = BUCKETS
        starts = np.concatenate([[0], ends[:-1]])
        return sum(np.add.reduceat(self.table[row], starts, axis=0, dtype=np.float64) for row in buckets)


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learns from rows of (``doc_id``, ``text``, ``lang``) with a language; none give a model that knows no language.

    Of each language at most ``SAMPLE_PER_LANGUAGE`` documents are used, chosen by a hash of the id.
    """
    named = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    # A language's rows are thinned out by hash to about twice the sample before they meet in one task.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sizes = named.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("rows"))  # one row per language
    near = F.col("lang") == F.col("of")
    thin = named.select("doc_id", "lang", place.alias("hash")).join(F.broadcast(sizes), near)
    thin = thin.where(F.col("hash") * (F.col("rows") / F.lit(2.0 * SAMPLE_PER_LANGUAGE)) < F.lit(1 << 40))
    first = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = thin.select("doc_id", "lang", "hash").withColumn("place", F.row_number().over(first))
    chosen = chosen.where(F.col("place") <= SAMPLE_PER_LANGUAGE).select(F.col("doc_id").alias("id"), F.col("lang").alias("of"))
    # SAMPLE_PER_LANGUAGE rows per language at most.
    sample = named.join(F.broadcast(chosen), (F.col("doc_id") == F.col("id")) & (F.col("lang") == F.col("of")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                folded = _folded(text.as_py())
                for at in range(0, len(folded), CHARACTERS_AT_ONCE):
                    buckets = ngram_buckets(folded[at : at + CHARACTERS_AT_ONCE]).ravel()
                    held = np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                    counts[lang] = counts.get(lang, 0) + held
        for lang, held in counts.items():
            found = np.flatnonzero(held)
            yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "bucket": pa.array(found), "n": pa.array(held[found])})

    totals = sample.select("text", "lang").mapInArrow(counted, "lang string, bucket long, n long")
    # At most BUCKETS rows per language.
    totals = totals.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(totals["lang"].unique()))
    table = np.full((BUCKETS + 1, len(languages)), SMOOTHING)
    table[totals["bucket"].to_numpy(np.int64), np.searchsorted(languages, totals["lang"])] += totals["n"].to_numpy(float)
    table = np.log(table / table[:BUCKETS].sum(0))
    table[BUCKETS] = 0
    return LanguageModel(languages, table.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) for every row, from its text alone.

    Texts that are NULL or have no letter are ``und`` with score 0. Repeated rows stay;
    other columns are ignored.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                languages, scores = model.predict(part["text"].to_pylist())
                yield pa.record_batch({"doc_id": part["doc_id"], "lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by its id's checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, train_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
