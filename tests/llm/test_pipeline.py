"""The corpus pipeline on a small made-up corpus: what each stage takes out, and what stays."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import packing
from ledgerlens.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
ASKED = "If Anna has 5 apples and gives 2 apples to Bob, how many apples does Anna have left after 3 days?"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    # "vile1" and so on stand for toxic expressions.
    toxic = [" ".join(f"vile{rng.randrange(9)}" if rng.random() < 0.3 else w for w in prose(60).split()) for _ in range(150)]
    plain = [prose(60) for _ in range(150)]
    near = plain[0].split()
    near[30] = "changed"
    rows = [*toxic, *plain, plain[0], " ".join(near), f"{prose(40)} {ASKED} {prose(40)}",
            f"{prose(30)} write to jo.x@mail.example.com or 10.0.0.1 {prose(30)}", None, "", prose(30_000)]
    path = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(rows)]
    spark.createDataFrame(table, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, None, int(i < 150)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ASKED)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def test_each_stage_takes_out_what_it_should(spark, corpus):
    path, rows = corpus
    docs = spark.read.parquet(f"{path}/documents.parquet")
    toxic, near, leaked, private, packed = (stage for _, stage in corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    everything = set(range(len(rows)))
    assert ids(toxic(spark, docs, path)) == everything - set(range(150))
    assert everything - ids(near(spark, docs, path)) == {300, 301}
    assert everything - ids(leaked(spark, docs, path)) == {302}
    clean = private(spark, docs, path)
    assert clean.columns == docs.columns
    changed = {r["doc_id"]: r["text"] for r in clean.collect() if r["text"] != rows[r["doc_id"]]}
    assert changed == {303: rows[303].replace("jo.x@mail.example.com", "[EMAIL]").replace("10.0.0.1", "[IP]")}


def test_whole_run(spark, corpus):
    path, rows = corpus
    found = {}
    for r in sorted(corpus_pipeline.run(spark, path).collect(), key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert set(found) == set(range(150, len(rows))) - {300, 301, 302}
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    assert all(found[i] == tokenizer.encode(rows[i] or "", add_special_tokens=False).ids + [1] for i in found if i != 303)


def test_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_word_memory_is_bounded_and_keeps_what_comes_again(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 200)
    encoder = packing.WordEncoder(packing.word_tokenizer())
    once = iter(range(10**6))
    for _ in range(20):
        text = " ".join(["again", "and", *(f"w{next(once)}" for _ in range(50))])
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 200 + 52
    encoder.encode([" ".join(["again", "and", *(f"w{next(once)}" for _ in range(200))])])
    encoder.encode(["new"])
    assert set(encoder.known) == {"again", "and", "new"}


def test_python_functions_get_long_texts_in_small_batches(spark):
    ship_package(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 3_000, 1, 1).selectExpr("repeat('long text ', 400) AS text")
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 3_000 * 4_000 and max(found) < 5 << 20
