"""Every stage of the corpus pipeline on odd rows made up by the test, and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm.bpe import load_automaton

PROSE = "The harbour was quiet when the last boat came in and the crew carried {} crates up to the old market hall"
CLASHES = ["domain", "epoch", "secrets", "end", "passes", "score", "good", "fingerprint", "component_id", "held", "id", "of", "ids"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Near and exact copies, a repeated row, a made-up credential, a very long text, and NULL in every column."""
    long_text = " ".join(f"item{k}" for k in range(60_000))
    texts = {
        1: PROSE.format("seven"),
        2: PROSE.format("seven"),
        3: f"password = hunter22x {' '.join(f'step{k}' for k in range(40))}",
        4: long_text,
        5: f"{long_text} end",
        6: None,
        7: "",
        8: " ".join(f"note{k}" for k in range(50)),
    }
    rows = [(k, t, "en" if k % 2 else None, "src0" if k % 3 else None, None if t is None else len(t)) for k, t in texts.items()]
    rows += [rows[-1], (None, "a text without an id", "en", "src1", 20)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(f"own {c}") for c in CLASHES})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, odd_docs, folder)
        assert found.schema.simpleString() == odd_docs.schema.simpleString(), name
        assert all(r[c] == f"own {c}" for r in found.select(*CLASHES).collect() for c in CLASHES), name
    # Without labels there is nothing to reject.
    assert stages["quality"](spark, odd_docs, folder).count() == odd_docs.count()
    kept = stages["near_duplicates"](spark, odd_docs, folder).select("doc_id").toPandas().doc_id
    assert sorted(kept.dropna()) == [1, 3, 4, 6, 8, 8] and kept.isna().sum() == 1
    clean = {r.doc_id: r for r in stages["secrets"](spark, odd_docs, folder).select("doc_id", "text", "n_chars").collect()}
    assert "hunter22x" not in clean[3].text and clean[3].n_chars == len(clean[3].text)
    assert clean[1].text == PROSE.format("seven") and clean[6].text is None
    tokens = stages["tokens"](spark, odd_docs, folder)
    assert tokens.count() == odd_docs.count()
    assert tokens.where("doc_id IN (6, 7)").agg(F.sum("n_tokens")).first()[0] == 0


def test_the_whole_pipeline(spark, odd_docs, folder, tmp_path):
    for name, docs in (("some", odd_docs), ("none", odd_docs.limit(0))):
        base = str(tmp_path / name)
        docs.write.parquet(f"{base}/documents.parquet")
        spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{base}/labels.parquet")
        found = corpus_pipeline.run(spark, base)
        assert found.columns == ["doc_id", "n_tokens", "ids"]
        assert (found.count() > 0) == (name == "some")


def test_token_ids_decode_to_the_texts(spark, odd_docs, folder):
    found = dict(corpus_pipeline.STAGES)["tokens"](spark, odd_docs, folder).where("doc_id IS NOT NULL").collect()
    automaton = load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(automaton.decode(r.ids) == texts[r.doc_id] and len(r.ids) == 4 * r.n_tokens for r in found)
