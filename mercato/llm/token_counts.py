"""Token counts of texts: batches go through a tokenizer that returns lengths only.

Texts are cut at spaces, tabs and line breaks, where the vocabulary's splitting
into words always ends a word, so the counts of the pieces add up to the text's. A long piece
is cut again where a letter follows an ideographic mark, which also ends a word. Equal short
pieces are counted once per worker. What is left to count is encoded in batches of
about equal size in bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LIMIT = 2048
BATCH_BYTES = 1 << 18
# Piece counts that a Python worker keeps; the table starts anew when it is full.
PIECES_KEPT = 1_000_000
# Longer pieces are counted each time, so that the table's size is bounded.
PIECE_CHARS = 64
_AFTER_MARK = regex.compile(r"(?<=[、。，！？；：])(?=\p{L})")
TEXTS_AT_ONCE = 256


class PieceCounter:
    """Counts tokens with a tokenizer that drops white space; remembers pieces it has counted."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {"": 0}

    def _learn(self, pieces: set[str]) -> None:
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece.encode("utf-8", "surrogatepass"))
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        for piece, encoding in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            self._known[piece] = len(encoding)

    def count(self, texts: list[str]) -> list[int]:
        if len(self._known) >= PIECES_KEPT:
            self._known = {"": 0}
        split = [self._pieces(text) for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self._known}
        self._learn(new)
        known = self._known.__getitem__
        counts = [sum(map(known, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > PIECE_CHARS:
                del self._known[piece]
        return counts

    @staticmethod
    def _pieces(text: str) -> list[str]:
        pieces = text.replace("\n", " ").replace("\t", " ").split(" ")
        if max(map(len, pieces)) <= PIECE_CHARS:
            return pieces
        return [part for piece in pieces for part in (_AFTER_MARK.split(piece) if len(piece) > PIECE_CHARS else (piece,))]


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_tokens``) for every row, for a tokenizer whose JSON ``definition`` drops white space.

    No special tokens are added; their strings in a text count as the library reads
    them. NULL counts as an empty text, which has none. Repeated rows stay; other
    columns are ignored.
    """
    # The definition's size is fixed, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        counter = PieceCounter(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts = counter.count([text or "" for text in part["text"].to_pylist()])
                sizes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": sizes, "n_tokens": pa.array(counts, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, definition).withColumn("over_limit", F.col("n_tokens") > LIMIT)
