"""Removal of passages that an earlier document already has, by automata of repeated phrases.

A phrase is a run of a few words. The job has three steps, each linear in the text:

1. Documents are dealt to shards of bounded size. Each shard lists its distinct phrases by
   hash, with the first document of the shard that has them.
2. The lists are exchanged by ranges of the hash. Where shards share a phrase, it recurs,
   and those that have it in later documents only are told its first document.
3. Each shard compiles the phrases that recur in it into Aho-Corasick automata of bounded
   size and streams its documents through them. That locates every occurrence, and words
   of occurrences in later documents than the first are removed.

A shard never asks for phrases that it does not hold, so no document meets the phrases of the
whole corpus. A phrase that a third of all documents share is listed once a shard.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PHRASE_WORDS = 13
SHARD_BYTES = 4 << 20
# Text whose phrases fall into one range of hashes, on average.
RANGE_BYTES = 8 << 20
WORDS_AT_ONCE = 1 << 16
# A longer passage is given to an automaton in parts, each of which starts at a multiple of so many words.
PASSAGE_WORDS = 10_000
# Words of passages that make up one automaton, give or take a passage.
AUTOMATON_WORDS = 1 << 18
# Where the letters of the automata's texts start; each needs fewer than a thousand of either kind.
_FIRST_LETTER, _SECOND_LETTER = 0x1000, 0x2000
_LAST_ID = np.iinfo(np.int64).max
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Fixed random numbers: hashes must be the same in every task.
_DRAWN = np.random.Generator(np.random.PCG64(13)).integers(0, 2**64 - 1, 258, dtype=np.uint64)
_BYTE_NUMBERS, _BASE, _PHRASE_BASE = _DRAWN[:256], _DRAWN[256] | np.uint64(1), _DRAWN[257] | np.uint64(1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _pack(numbers: np.ndarray) -> bytes:
    """Compresses long numbers byte by byte of their places, so that equal leading bytes cost nothing."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words of a text given as bytes: polynomials of the bytes' random numbers, modulo 2^64."""
    found = []
    for at in range(0, len(starts), WORDS_AT_ONCE):
        begin, end = starts[at : at + WORDS_AT_ONCE], ends[at : at + WORDS_AT_ONCE]
        part = _BYTE_NUMBERS[text[begin[0] : end[-1]]]
        powers = np.cumprod(np.full(len(part), _BASE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers)])
        # Dividing by the power at a word's start makes its hash the same everywhere.
        back = np.cumprod(np.full(len(part), _BASE_INVERSE))
        hashed = (sums[end - begin[0]] - sums[begin - begin[0]]) * back[begin - begin[0]]
        found.append(hashed ^ (hashed >> np.uint64(29)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class Shard:
    """Some documents as one row of words, by ascending id, with their distinct phrases.

    ``keys`` are the phrases' hashes, ascending; ``at`` is the word where each first starts, ``first``
    the document it starts in, and ``times`` how often it occurs. A document without an id comes after all others.
    """

    def __init__(self, table: pa.Table, phrase_words: int) -> None:
        ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = table["text"].take(pa.array(self.order)).to_pylist()
        # Every word has white space on both sides.
        self.text = np.frombuffer(b"\n".join([b"", *(text or b"" for text in texts), b""]), np.uint8)
        space = _SPACES[self.text]
        self.starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self.ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        self.text_ends = np.cumsum([len(text or b"") + 1 for text in texts])
        self.word_ends = np.searchsorted(self.starts, self.text_ends)
        self.document = np.repeat(np.arange(len(ids)), np.diff(self.word_ends, prepend=0))
        self.words = word_hashes(self.text, self.starts, self.ends)
        last = phrase_words - 1
        count = max(len(self.words) - last, 0)
        begins = np.flatnonzero(self.document[:count] == self.document[last:])
        phrases = np.zeros(count, np.uint64)
        for k in range(phrase_words):
            phrases = phrases * _PHRASE_BASE + self.words[k : k + count]
        phrases = (phrases ^ (phrases >> np.uint64(32)))[begins]
        order = np.argsort(phrases)
        phrases = phrases[order]
        groups = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]))
        self.keys, self.times = phrases[groups], np.diff(groups, append=len(phrases))
        self.at = begins[np.minimum.reduceat(order, groups)] if len(groups) else begins
        self.first = self.ids[self.document[self.at]]

    def ranges(self, count: int) -> np.ndarray:
        """Where each of ``count`` equal ranges of hashes starts among the keys, and the end."""
        edges = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.keys, edges), [len(self.keys)]])


def first_documents(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each entry the smallest document among the entries of the same key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.minimum.reduceat(documents[order], starts)
    found = np.empty_like(documents)
    found[order] = np.repeat(least, np.diff(starts, append=len(keys)))
    return found


def recurring_passages(shard: Shard, first: np.ndarray, recurs: np.ndarray, phrase_words: int) -> tuple[np.ndarray, ...]:
    """(start, words, first document) of the shard's recurring passages.

    Phrases that follow each other and that the shard has only there make up one passage. Each of them
    starts in a document before this one, so the last of those stands for all.
    """
    phrases = np.flatnonzero(recurs)
    phrases = phrases[np.argsort(shard.at[phrases])]
    start, once = shard.at[phrases], shard.times[phrases] == 1
    joined = (start[1:] == start[:-1] + 1) & once[1:] & once[:-1] & (start[1:] % PASSAGE_WORDS > 0)
    begin = np.flatnonzero(np.concatenate([np.ones(min(len(start), 1), bool), ~joined]))
    if not len(begin):
        return start, start, start
    end = np.append(begin[1:], len(start)) - 1
    return start[begin], start[end] - start[begin] + phrase_words, np.maximum.reduceat(first[phrases], begin)


def covered_words(shard: Shard, first: np.ndarray, recurs: np.ndarray, phrase_words: int) -> np.ndarray:
    """Marks the words of every occurrence of a recurring passage that lies in a later document than its first."""
    start, size, origin = recurring_passages(shard, first, recurs, phrase_words)
    edges = np.zeros(len(shard.words) + 1, np.int64)
    words = np.unique(shard.words, return_inverse=True)[1] if len(start) else None
    parts = np.flatnonzero(np.diff(np.cumsum(size) // AUTOMATON_WORDS, prepend=-1))
    for part in map(slice, parts, [*parts[1:], len(start)]):
        # Each word of these passages is spelled with two letters, which keeps the automaton's states narrow; all others are blanks.
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, start[part], 1)
        np.add.at(inside, start[part] + size[part], -1)
        used = np.unique(words[np.cumsum(inside)[:-1] > 0])
        width = math.isqrt(len(used)) + 1
        letters = np.full((words.max() + 1, 2), ord(" "), "<u4")
        letters[used, 0] = _FIRST_LETTER + np.arange(len(used)) // width
        letters[used, 1] = _SECOND_LETTER + np.arange(len(used)) % width
        text = letters[words].tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, (at, count) in enumerate(zip(start[part].tolist(), size[part].tolist())):
            automaton.add_word(text[2 * at : 2 * (at + count)], k)
        automaton.make_automaton()
        found = np.fromiter((number for match in automaton.iter(text) for number in match), np.int64).reshape(-1, 2)
        last, passage = found[:, 0] // 2, found[:, 1]
        begin = last + 1 - size[part][passage]
        later = (shard.document[begin] == shard.document[last]) & (origin[part][passage] < shard.ids[shard.document[last]])
        np.add.at(edges, begin[later], 1)
        np.add.at(edges, last[later] + 1, -1)
    return np.cumsum(edges)[:-1] > 0


def kept_texts(shard: Shard, gone: np.ndarray) -> list[bytes]:
    """Each document's words that are not gone, parted by single spaces."""
    edges = np.zeros(len(shard.text) + 1, np.int8)
    edges[shard.starts[~gone]] += 1
    edges[shard.ends[~gone] + 1] -= 1  # with the white space behind the word
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    text = np.where(_SPACES[shard.text], np.uint8(ord(" ")), shard.text)[inside].tobytes()
    ends = np.concatenate([[0], np.cumsum(inside)[shard.text_ends]]).tolist()
    return [text[a : max(a, b - 1)] for a, b in zip(ends, ends[1:])]


def remove_repeated_passages(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``kept``) of every row: its text without what earlier documents have.

    Words are what white space of ASCII parts. A word goes if a run of ``phrase_words`` words around it
    also occurs in a document with a smaller ``doc_id``; what is removed elsewhere does not matter.
    ``kept`` has the other words, parted by single spaces. NULL and empty texts have no words. Rows
    of equal ``doc_id`` remove nothing from each other. Those without an id come after all others
    and also leave each other alone. Other columns are ignored.

    Across shards phrases are told apart by 64 bits of hash, within a shard word by word.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, ranges = size // SHARD_BYTES + 1, size // RANGE_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # By id and text, so that rows without an id spread too.
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))).groupBy("shard")

    def list_phrases(key: tuple, table: pa.Table) -> pa.Table:
        shard = Shard(table, phrase_words)
        ends = shard.ranges(ranges).tolist()
        rows = [
            {"range": r, "shard": key[0].as_py(), "keys": _pack(np.diff(shard.keys[a:b], prepend=np.uint64(0))), "first": _pack(shard.first[a:b])}
            for r, (a, b) in enumerate(zip(ends, ends[1:]))
            if a < b
        ]
        return pa.Table.from_pylist(rows, listed)

    def find_recurring(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        documents = np.concatenate([_unpack(d, np.int64) for d in table["first"].to_pylist()])
        first = first_documents(np.concatenate(keys), documents)
        rows, at = [], 0
        for r, shard, own in zip(table["range"].to_pylist(), table["shard"].to_pylist(), keys):
            told = np.nonzero(first[at : at + len(own)] < documents[at : at + len(own)])[0]
            if len(told):
                rows.append({"range": r, "shard": shard, "places": _pack(np.diff(told, prepend=0)), "first": _pack(first[at + told])})
            at += len(own)
        return pa.Table.from_pylist(rows, answered)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table, phrase_words)
        first, recurs, ends = shard.first.copy(), shard.times > 1, shard.ranges(ranges)
        for answer in answers.to_pylist():
            places = ends[answer["range"]] + np.cumsum(_unpack(answer["places"], np.int64))
            first[places], recurs[places] = _unpack(answer["first"], np.int64), True
        gone = covered_words(shard, first, recurs, phrase_words)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[shard.word_ends], prepend=0)
        return pa.table({"doc_id": table["doc_id"].take(pa.array(shard.order)), "n_words": np.diff(shard.word_ends, prepend=0), "n_removed": removed, "kept": pa.array(kept_texts(shard, gone), pa.binary())})

    listed = pa.schema({"range": pa.int64(), "shard": pa.int64(), "keys": pa.binary(), "first": pa.binary()})
    answered = pa.schema({"range": pa.int64(), "shard": pa.int64(), "places": pa.binary(), "first": pa.binary()})
    lists = dealt.applyInArrow(list_phrases, "range long, shard long, keys binary, first binary")
    answers = lists.groupBy("range").applyInArrow(find_recurring, "range long, shard long, places binary, first binary")
    result = dealt.cogroup(answers.groupBy("shard")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary")
    return result.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has, as a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
