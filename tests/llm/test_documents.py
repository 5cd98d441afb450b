"""Corpus operators on small made-up documents against plain Python versions of what they promise."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import (
    decontamination, fingerprints, jaccard_join, packing, personal_data, sharding, substrings, toxicity)

SCHEMA = "doc_id long, text string, spans string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(40)
    rows = [prose(rng.randint(1, 200)) for _ in range(40)] + [base, base, base.upper(), "", None, "  \n", "a", "x y", "x  y"]
    for edits in (1, 2, 3, 5, 8):
        near = base.split()
        for i in rng.sample(range(len(near)), edits):
            near[i] = rng.choice(words)
        rows.append(" ".join(near))
    rows += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)] + ["la " * 300, prose(20_000)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in texts.items()], SCHEMA).repartition(3).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}
    assert jaccard_join.near_duplicates(empty(spark)).count() == 0


def test_rows_that_share_an_id_are_compared_by_their_own_texts(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    # The first two are near copies; the third has the second's id.
    rows = [(1, text("a")), (2, text("a", 61)), (2, text("b")), (3, text("b", 61)), (1, text("c"))]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [
        (1, 56, 1), (1, 56, 1), (2, 56, 2), (2, 57, 1), (3, 57, 2)]


def test_fingerprints_estimate_and_merge(spark, docs, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs).collect()}
    assert found[40] == found[41] and found[43] == found[44] == ""
    long = fingerprints.decode(found[max(texts)])
    assert abs(fingerprints.distinct_count(long) / len(shingles(texts[max(texts)])) - 1) < 0.4
    for a, b in ((40, 49), (40, 53), (0, 1)):
        true = len(shingles(texts[a]) & shingles(texts[b])) / len(shingles(texts[a]) | shingles(texts[b]))
        assert abs(fingerprints.resemblance(*map(fingerprints.decode, (found[a], found[b]))) - true) < 0.15
    parts = spark.createDataFrame([("s", found[0]), ("s", found[1])], "source string, fingerprint string")
    merged = fingerprints.merge_fingerprints(parts, ["source"]).first()["fingerprint"]
    union = np.union1d(fingerprints.decode(found[0]), fingerprints.decode(found[1]))[:fingerprints.SKETCH_SIZE]
    assert merged == fingerprints.encode(union)


def test_empty_parts_take_no_place_in_a_merged_fingerprint(spark):
    whole = np.arange(1, 200, dtype=np.uint64)
    rows = [("s", fingerprints.encode(whole[:100])), ("s", fingerprints.encode(whole[100:])), ("s", ""), ("s", None), ("t", "")]
    parts = spark.createDataFrame(rows, "source string, fingerprint string")
    merged = {r["source"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(parts, ["source"]).collect()}
    assert merged == {"s": fingerprints.encode(whole[:fingerprints.SKETCH_SIZE]), "t": ""}


@pytest.mark.parametrize("crowded", [substrings.CROWDED_RUNS, 3])
def test_repeated_strings_match_a_search_of_every_position(spark, docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED_RUNS", crowded)
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s:s + 100] |= data[s:s + 100] in seen
            seen.add(data[s:s + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[i] = (len(data), int(gone.sum()), hashlib.sha256(left).hexdigest())
    found = substrings.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found} == expected
    assert substrings.remove_repeats(empty(spark)).count() == 0


def test_packing_keeps_every_token_once(spark, docs, texts):
    path = packing.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    for i, text in texts.items():
        ids = [x for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]) for x in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    lengths = Counter()
    for r in rows:
        lengths[r["sequence_id"]] += r["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack_documents(empty(spark), path).count() == 0


def test_shards_are_shuffled_without_gaps(spark, docs, texts):
    rows = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=20_000).collect()
    assert {r["doc_id"]: (r["text"], r["size"], r["text_crc32"]) for r in rows} == {
        i: (t, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    grown = {r["doc_id"]: r["shard"] for r in sharding.shuffle_into_shards(docs, shards=5).collect()}
    assert all(r["grown_shard"] == grown[r["doc_id"]] and grown[r["doc_id"]] in (r["shard"], 4) for r in rows)
    assert sharding.shuffle_into_shards(empty(spark)).count() == 0


def test_shards_keep_their_order_on_any_cluster(spark, docs):
    order = lambda rows: {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(
        rows, shards=4, bucket_bytes=20_000, keep=["doc_id"]).collect()}
    first, settings = order(docs), {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7",
                                    "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert order(docs.repartition(11)) == first
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_certain_personal_data():
    # Made-up addresses and numbers.
    text = "x.y@mail.example.com 10.0.0.256 10.0.0.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (017) 555-7713 @ a@b"
    spans = personal_data.strict_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] == [
        ("email", "x.y@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.redact(text, spans[:1]).startswith("[EMAIL] 10")


def test_loose_personal_data_is_learnt_from_certain():
    # Made-up addresses and numbers.
    texts = [f"Please call us, phone +44 20 {7000 + i} {1000 + 7 * i}, or write to jo.x{i}@mail{i}.example.com today. "
             f"The sizes were {i} 20 {300 + i} bytes and it stood at rest{i} dot end." for i in range(200)]
    rows = [row for t in texts for row in personal_data.examples(t)]
    random.Random(1).shuffle(rows)
    x, y = zip(*rows)
    judge = personal_data.SpanJudge().fit(np.array(x, float), np.array(y, float))
    text = "Our phone 44 20 7946 0958, or write to ann.x5 at mail5 dot example dot com today. The sizes were 7 20 345 bytes."
    found = judge.more_spans(text, personal_data.strict_spans(text))
    assert {(k, text[a:b].strip()) for a, k, b in found} == {(3, "44 20 7946 0958"), (0, "ann.x5 at mail5 dot example dot com")}


def test_spelled_out_addresses_without_sign_or_digit_are_proposed():
    # Made-up addresses.
    for address in ("ann [at] mail [dot] example", "ann (at) mail.example", "ann at mail.example"):
        text = f"Write to {address}"
        assert personal_data.may_hold_data(text)
        assert [text[a:b].strip().endswith(address) for a, k, b in personal_data.propose(text) if k == 0] == [True]


def test_personal_data_of_odd_texts(spark, docs, texts):
    judge = personal_data.fit_judge(docs)
    rows = personal_data.find_personal_data(docs, judge, ["doc_id"], redacted="clean").collect()
    assert {r["doc_id"]: r["clean"] for r in rows} == texts and {r["spans"] for r in rows} == {""}
    assert personal_data.find_personal_data(empty(spark), personal_data.fit_judge(empty(spark)), ["doc_id"]).count() == 0


def test_reworded_questions_need_consistent_values(spark):
    asked = "If Anna has 5 apples and gives 2 apples to Bob, how many apples does Anna have left after 3 days?"
    told = "so: If Carl has 9 apples and gives 4 apples to Dora, how many apples does {} have left after 6 days? yes"
    rows = [(1, told.format("Carl")), (2, asked), (3, None), (4, ""), (5, "How many apples does Emil have?")]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(7, asked)], "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found.collect()} == {(1, 7, True), (2, 7, False)}


def test_short_questions_leave_the_others_alone(spark):
    asked = "If Anna has 5 apples and gives 2 apples to Bob, how many apples does Anna have left after 3 days?"
    docs = spark.createDataFrame([(1, "we have left after 3 days of rain"), (2, f"so {asked}"), (3, "Tell me: what is the capital city?")],
                                 "doc_id int, text string")
    find = lambda *items: sorted(map(tuple, decontamination.find_benchmark_items(
        docs, spark.createDataFrame(items, "item_id int, text string")).collect()))
    long, short = (7, asked), (8, "What is the capital city?")
    assert [r[:2] for r in find(long)] == [(2, 7)] and [r[:2] for r in find(short)] == [(3, 8)]
    assert find(long, short, (9, "too short")) == find(long) + find(short)


def test_questions_in_capitals_within_other_text(spark):
    asked = "If Anna has 5 apples and gives 2 apples to Bob, how many apples does Anna have left after 3 days?"
    rows = [(1, f"The text before. {asked.upper()} The text after."), (2, f"so {asked.title()}"), (3, "Some Other Text " * 9)]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(7, asked)], "item_id int, text string"))
    assert {(r["doc_id"], r["position"], r["changed"]) for r in found.collect()} == {(1, 3, False), (2, 1, False)}


def test_toxicity_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, data).filter("held_out").join(labels, "doc_id").collect()
    toxic, ordinary = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in ordinary]) > 0.93
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_words_of_all_labelled_documents_count(spark):
    # Made-up texts; the rare word is in few of many toxic ones.
    rows = [(i, f"common words {'rare' if i % 50 == 1 else 'other'} here", i % 2) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    count = toxicity.word_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "word_counts", lambda texts: seen.append(texts.count()) or count(texts))
        toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), "doc_id", "text", "toxic", 100)
    assert seen == [3800]


def test_preceding_words_are_counted_exactly(spark):
    # Made-up texts: "last" follows 300 different words, each in two texts of different classes.
    rows = [(f"w{i % 300} last w{i % 300} last", i // 300) for i in range(600)] + [("last", 1), ("", 0)]
    texts = spark.createDataFrame(rows, "text string, toxic int").repartition(4)
    counts, preceding = toxicity.word_counts(texts)
    (words, _), = toxicity.text_words(pa.array(["last w7"]))
    assert counts[words].tolist() == [[600, 601], [2, 2]]
    # The start of a text counts as a word before: "w7" follows it and "last".
    assert preceding[words].tolist() == [301, 2]


def test_toxicity_without_labels(spark, docs, texts):
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] < 0.5 for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()} == {True}
