"""Token counts, BPE, quality and language models, on small made-up texts and held-out labels."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import bpe, language, token_counts

ODD_TEXTS = [
    None,
    "",
    "   ",
    "\n\t a  b \n",
    "it's we'll 12,345.67 don't!!",
    "<|endoftext|>twice<|endoftext|> and <|startoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaa abababababab ------------------ ====",
    "ünïcödé ÉCOLE école 日本語テキスト 𝔘𝔫𝔦   \x1c \x00 .",
    "long " * 40_000,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumns(
        {"ids": F.lit("clash"), "n_tokens": F.lit(-1), "score": F.lit("clash")}
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_automaton_gives_the_librarys_tokens_and_round_trips(spark, odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.encode_texts(odd_docs, bpe.load_automaton(path)).collect()}
    assert len(found) == len(ODD_TEXTS)
    for k, text in enumerate(ODD_TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert memoryview(bytes(found[k].ids)).cast("I").tolist() == want
        assert found[k].decoded == (text or "")


def test_automaton_agrees_on_whole_documents(spark, small_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    library, automaton = Tokenizer.from_file(path), bpe.load_automaton(path)
    for (text,) in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect():
        assert memoryview(automaton.encode(text or "")).cast("I").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_counts_are_the_librarys(spark, odd_docs, small_dir):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = odd_docs.select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("doc_id") + 1000, "text")
    )
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, definition).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False))
        assert r.n_bytes == len(texts[r.doc_id].encode())


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, mid_dir).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_languages_of_odd_texts(spark, odd_docs):
    known = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (None, "x", "en"), (4, "y", None)],
        "doc_id long, text string, lang string",
    )
    model = language.train_languages(known)
    assert model.languages == ("de", "en")
    found = {r.doc_id: r for r in language.identify_languages(odd_docs, model).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2)] == ["und"] * 3
    assert found[8].lang_pred in ("de", "en")
    untaught = language.train_languages(known.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd_docs, untaught).collect()} == {"und"}


def test_long_pieces_are_not_kept():
    # Texts without spaces, made of repeated characters.
    texts = ["漢" * 5_000 + "。" + "字" * 300 + str(k) for k in range(40)] + ["unspaced" * 900]
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        counter = token_counts.PieceCounter(file.read())
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    assert counter.count(texts) == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert max(map(len, counter._known)) <= token_counts.PIECE_CHARS
    automaton = bpe.load_automaton(os.path.join(folder, "byte_bpe_50k.json"))
    assert all(automaton.decode(automaton.encode(f"a word, {text} ")) == f"a word, {text} " for text in texts)
    assert max(map(len, automaton._pieces)) <= bpe.PIECE_CHARS
