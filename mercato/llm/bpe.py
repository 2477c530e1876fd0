"""Byte-level BPE by a tokenization automaton.

The automaton reads tokens: its states are "just after token u", and it accepts
exactly the token sequences that BPE produces. It is compiled merge by merge. It starts
with one arc per byte from every state. The gadget for the merge of a and b into c

* makes the state after c a copy of the state after b;
* removes arc b from the state after a, since BPE never leaves that pair unmerged;
* adds arc c to every state that has arc a.

Every word is spelled by exactly one path, and the path's arcs are its tokens. The finished
table has a bit for each state and token, and encoding only reads it. Words are split
beforehand, so a token that begins with a space can only open one; it needs no arcs unless
it is all white space. Decoding emits the label of each arc.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The split into words that byte-level BPE vocabularies of this family are made for.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Where a space is followed by white space, a word need not start at it.
_WIDE_SPACE = regex.compile(r" \s")
_MARKS = {".", ","}
# What may follow a space inside a word: nothing but white space, whose characters beyond ASCII start with these bytes.
_SPACE_BYTES = {b"", b"\xc2", b"\xe1", b"\xe2", b"\xe3"}
# Encoded pieces of text between spaces that a Python worker keeps; the table starts anew when it is full.
PIECES_KEPT = 700_000
# Longer pieces are encoded each time, so that the table's size is bounded.
PIECE_CHARS = 64
# Rows sent back at a time hold about this many bytes of text.
BYTES_AT_ONCE = 8 << 20


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: itself if printable, else 256 and up."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of a vocabulary: ``encode`` finds a text's tokens, ``decode`` emits their labels."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]) -> None:
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.labels = {i: as_bytes(t) for t, i in vocabulary.items() if t not in special}
        self.labels |= {i: t.encode() for t, i in special.items()}
        self.special = special
        self._special_at = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        made = {vocabulary[left + right] for left, right in merges}
        self._ids = {self.labels[i]: i for i in self.labels if i in made or len(self.labels[i]) == 1 and i not in special.values()}
        self._compile([(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in merges])
        # The length of the longest token that starts with the given four bytes.
        self._longest: dict[bytes, int] = {}
        for label in self._ids:
            if len(label) > 3:
                self._longest[label[:4]] = max(len(label), self._longest.get(label[:4], 4))
        self._pieces: dict[str, bytes] = {}

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        """Builds the table of arcs, one row of bits a state, in the order in which the merges make them."""
        made = {c for _, _, c in merges}
        order = [i for i in self._ids.values() if i not in made] + list(dict.fromkeys(c for _, _, c in merges))
        row = {token: k for k, token in enumerate(order)}
        inner = [token for token in order if not self.labels[token].startswith(b" ") or self.labels[token].lstrip()[:1] in _SPACE_BYTES]
        column = {token: k for k, token in enumerate(inner)}
        width = len(inner) // 8 + 1
        table = np.zeros((len(order), width), np.uint8)
        states = len(order) - len(made)
        for token in order[:states]:
            if token in column:
                table[:states, column[token] >> 3] |= 1 << (column[token] & 7)
        for a, b, c in merges:
            is_new = row[c] == states  # else another merge has made this token before
            if is_new:
                table[states] = table[row[b]]
                states += 1
            if b in column:
                table[row[a], column[b] >> 3] &= ~(1 << (column[b] & 7)) & 0xFF
            if is_new and c in column:
                has_arc = table[:states, column[a] >> 3] >> (column[a] & 7) & 1
                table[:states, column[c] >> 3] |= has_arc << (column[c] & 7)
        self._table = table.tobytes()
        self._row_at = {token: k * width for token, k in row.items()}
        self._column_at = {token: (k >> 3, 1 << (k & 7)) for token, k in column.items()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pieces": {}}

    def has_arc(self, after: int, token: int) -> bool:
        """Whether the state after one token has an arc for another."""
        place, bit = self._column_at.get(token, (0, 0))
        return self._table[self._row_at[after] + place] & bit > 0

    def _path(self, word: bytes) -> list[int]:
        """The one path that spells a word, looking for long arcs first."""
        ids, size, longest, table, row_at, column_at = self._ids, len(word), self._longest, self._table, self._row_at, self._column_at
        path: list[int] = []
        at, reach, last = 0, min(size, longest.get(word[:4], 3)), -1
        dead: set[int] = set()  # places that no path can pass
        while at < size:
            for end in range(reach, at, -1):
                token = ids.get(word[at:end])
                if token is not None and end not in dead:
                    if last >= 0:
                        place, bit = column_at.get(token, (0, 0))
                    if last < 0 or table[row_at[last] + place] & bit:
                        path.append(token)
                        last, at = token, end
                        reach = min(size, at + longest.get(word[at : at + 4], 3))
                        break
            else:
                # Only one valid token leads to a place, so a place without a way on need not be tried again.
                dead.add(at)
                reach = at - 1
                at -= len(self.labels[path.pop()])
                last = path[-1] if path else -1
        return path

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit numbers."""
        if self._special_at and self._special_at.search(text):
            parts, at = [], 0
            for match in self._special_at.finditer(text):
                parts += [self._encode_plain(text[at : match.start()]), np.uint32(self.special[match[0]]).tobytes()]
                at = match.end()
            return b"".join([*parts, self._encode_plain(text[at:])])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text):
            return self._encode_words(text)
        # Every space starts a word, so the pieces between spaces can be encoded one by one, each with its space.
        first, *rest = text.split(" ")
        known = self._pieces
        if len(known) >= PIECES_KEPT:
            known.clear()
        parts = [self._encode_words(first)]
        for piece in rest:
            code = known.get(piece)
            if code is None:
                stem, mark = piece[:-1], piece[-1:]
                if mark in _MARKS and stem.isalpha():  # a word and a mark, which is a word of its own
                    code = known.get(stem)
                    if code is None:
                        code = self._encode_word(" " + stem)
                        if len(stem) <= PIECE_CHARS:
                            known[stem] = code
                    code += self._encode_word(mark)
                else:
                    code = self._encode_word(" " + piece) if piece.isalpha() else self._encode_words(" " + piece)
                    if len(piece) <= PIECE_CHARS:
                        known[piece] = code
            parts.append(code)
        return b"".join(parts)

    def _encode_word(self, word: str) -> bytes:
        return array("I", self._path(word.encode("utf-8", "surrogatepass"))).tobytes()

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self._encode_word, WORDS.findall(text)))

    def decode(self, codes: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(codes, "<u4").tolist())).decode("utf-8", "replace")


def load_automaton(path: str) -> TokenAutomaton:
    """Compiles a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stated["model"]["merges"]]
    special = {t["content"]: t["id"] for t in stated["added_tokens"]}
    return TokenAutomaton(stated["model"]["vocab"], merges, special)


def encode_texts(docs: DataFrame, automaton: TokenAutomaton, decode: bool = True) -> DataFrame:
    """(``doc_id``, ``ids`` binary, ``decoded``): every text's token ids and the text they decode to, NULL unless ``decode``.

    ``ids`` packs little-endian unsigned 32-bit numbers. The strings of special tokens
    in a text become those tokens. NULL counts as an empty text, which has no
    tokens. Repeated rows stay; other columns are ignored.
    """
    # The vocabulary's size is fixed, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            ids, texts, first, size = [], [], 0, 0
            for k, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                ids.append(automaton.encode(text))
                texts.append(automaton.decode(ids[-1]) if decode else None)
                size += len(text)
                if size >= BYTES_AT_ONCE or k == len(batch) - 1:
                    yield pa.record_batch({"doc_id": batch["doc_id"][first : k + 1], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(texts, pa.string())})
                    ids, texts, first, size = [], [], k + 1, 0

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, ids binary, decoded string"
    )


def digest(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text, per row."""
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes and decodes every document; ``tokenizer`` defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digest(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_automaton(path)))
