"""Mixing, secrets, language, fingerprints, vectors, archives, packing and the whole pipeline."""

import io
import os
import random
import re
import string

import numpy as np
import pytest
from conftest import SCHEMA, sentence
from pyspark.sql import functions as F

import corpus_pipeline
from servq.llm import language_id, mixture, packing, secret_scan, sketches, vector_search, warc


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 50)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mixture.plan_mixture(docs, F.col("words")).collect()
    sizes = {}
    for _, source, n in rows:
        sizes[source] = sizes.get(source, 0) + n
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:  # fill by weight, cap, share out again
        level = (budget - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for source in weights:
        target = 2 * sizes[source] if source in full else level * weights[source]
        of_source = [r for r in mixed if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 for r in of_source)
        assert abs(sum(r["taken"] for r in of_source) - target) < 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)


def test_mixture_takes_nothing_of_wordless_sources(spark):
    rows = [(1, "a", "one two three"), (2, "b", None), (3, "b", " "), (4, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("ramp", F.lit("kept"))
    mixed = mixture.plan_mixture(docs, mixture.count_words(F.col("text"))).collect()
    assert {r.doc_id: (r.taken, r.target, r.ramp) for r in mixed} == {1: (5, 4.5, "kept"), **{i: (0, 0.0, "kept") for i in (2, 3, 4)}}
    none = mixture.plan_mixture(docs.where("doc_id > 1"), mixture.count_words(F.col("text")))
    assert [r.taken for r in none.collect()] == [0, 0, 0]


def test_mixture_positions_follow_the_schedule(spark):
    rows = [(i, "abc"[i % 3], 10) for i in range(3000)]
    mixed = mixture.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words"))
    read = mixed.select("source", F.explode("passes").alias("p")).select("source", "p.position", "p.words").collect()
    for source, ramp in zip("abc", (-0.5, 0.0, 0.5)):
        own = [r for r in read if r.source == source]
        total = sum(r.words for r in own)
        for t in (0.25, 0.5, 0.75):  # the weight 1 + ramp * (2t - 1), added up to t
            assert abs(sum(r.words for r in own if r.position < t) / total - (ramp * t * t + (1 - ramp) * t)) < 0.01


def test_mixture_of_odd_and_no_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        mixed = mixture.in_training_order(mixture.plan_mixture(docs, mixture.count_words(F.col("text"))))
        assert mixed.count() == docs.count()


def test_secrets_of_known_forms_and_random_tokens(spark):
    rng = random.Random(2)
    token = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(48))  # made up for the test
    texts = {
        1: 'é PassWord: "abc123" secret=token:abcdefgh api_key=x',
        2: "id AKIA" + "A1B2" * 4 + " then " + "0af9" * 6,
        3: f"see {token} here",
        4: "ProductDetailPage/IndexItem1234567 Donaudampfschifffahrtsgesellschaft",
        5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.s for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.as_text(F.col("spans")).alias("s")).collect()}
    assert found == {1: "assign:2:19", 2: "access:3:23,hex:29:53", 3: "random:4:52", 4: "", 5: ""}


def test_random_tokens_of_one_case_are_secrets(spark):
    rng = random.Random(4)
    draw = lambda letters: "".join(rng.choice(letters + string.digits) for _ in range(48))
    lower, upper, mixed = (draw(x) for x in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters))  # made up for the test
    texts = [lower, upper, f"{lower[:24]}-{lower[24:]}", f"id={mixed}", "a1" + "-" * 40, "the-history-of-the-seven-streets-in-the-street-there-1"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.as_text(F.col("spans")).alias("s")).collect()}
    assert spans == {0: "random:0:48", 1: "random:0:48", 2: "random:0:49", 3: "random:0:51", 4: "", 5: ""}


def _known_secrets(text):
    """Spans of the three known forms by Python's own regular expressions, in the order of the operator."""
    spans = []
    for rank, (pattern, group, least) in enumerate((
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24),
    )):
        spans += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(spans)


def test_known_secrets_equal_a_plain_scan(spark):
    rng = random.Random(12)
    made_up = ["password", "Token", "api_key", "apikey", "=", ":", " ", " = ", '"', "é", "AKIA" + "Z9" * 8, "AKIA12", "0af3" * 6, "0af3", "secret", "x9_/Q-", "\n"]  # no real secrets
    texts = ["".join(rng.choice(made_up) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        assert [tuple(s) for s in r.spans if s["rank"] < 3] == _known_secrets(texts[r.doc_id])
        random_ones = [s for s in r.spans if s["rank"] == 3]
        assert not any(b <= s["start"] and s["end"] <= e for s in random_ones for b, _, e in _known_secrets(texts[r.doc_id]))


def test_secrets_of_odd_and_no_rows(odd_docs, no_docs):
    assert secret_scan.find_secrets(odd_docs).count() == odd_docs.count()
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = language_id.held_out(F.col("doc_id"))
    told = language_id.predict(docs.where(held_out), language_id.learn(docs.where(~held_out)))
    assert told.where("lang = lang_pred").count() >= 0.97 * told.count()


def test_language_of_odd_and_no_rows(odd_docs, no_docs):
    told = language_id.predict(odd_docs, language_id.learn(odd_docs)).collect()
    assert {r.lang_pred for r in told if not r.text or not r.text.strip()} == {"und"}
    assert {r.lang_pred for r in language_id.predict(odd_docs, language_id.learn(no_docs)).collect()} == {"und"}


def _sketch(text):
    """The fingerprint's definition, given the hashes of all shingles."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    return [words[i : i + 5] for i in range(len(words) - 4)] if len(words) >= 5 else [words] if words else []


def test_fingerprints_hold_every_hash_below_the_threshold(spark):
    rng = random.Random(3)
    texts = [sentence(rng, n) for n in (0, 1, 4, 5, 6, 9, 40, 300, 300)] + [None, " a\tb  a b a b a b "]
    shingles = sorted({tuple(s) for t in texts for s in _sketch(t)})
    df = spark.createDataFrame([(list(s),) for s in shingles], "s array<string>")
    hashed = F.when(F.size("s") == 5, F.xxhash64(*[F.get("s", F.lit(i)) for i in range(5)])).otherwise(F.xxhash64("s"))
    hashes = {tuple(r.s): r.h % 2**64 for r in df.withColumn("h", hashed).collect()}
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", sketches.fingerprint(F.col("text")).alias("f"))
    for r in found.collect():
        kept = {hashes[tuple(s)] for s in _sketch(texts[r.doc_id])}
        assert r.f == sorted({h >> 30 for h in kept if h < 2**62})


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    rng = random.Random(9)
    rows = [(sentence(rng, rng.randint(5, 80)), sentence(rng, rng.randint(5, 80))) for _ in range(50)]
    both = spark.createDataFrame(rows, "a string, b string").select(
        sketches.fingerprint(F.col("a")).alias("a"), sketches.fingerprint(F.col("b")).alias("b"),
        sketches.fingerprint(F.concat_ws(" ", "a", "b")).alias("joined"),
    ).withColumn("merged", sketches.merged(F.col("a"), F.col("b"))).withColumn("part", sketches.containment(F.col("a"), F.col("joined")))
    for r in both.collect():
        assert r.merged == sorted({*r.a, *r.b}) and set(r.merged) <= set(r.joined)
        assert r.part == (1.0 if r.a or not r.joined else 0.0)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:200] = vectors[100]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0] * 15), (None, vectors[3].tolist()), rows[50]]
    found = vector_search.nearest_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0
    ).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = unit @ unit[query]
        best = sorted((-round(s, 12), i) for i, s in enumerate(scores) if i != query)[:5]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(mine) == 5
        hits += len({i for _, i in best} & set(mine))
    assert hits >= 0.9 * 60 and len(found) == 60


def _recall(vectors, plan, queries):
    """Share of the five nearest vectors that a plan's cells hold."""
    grid = vector_search.Grid(vectors.shape[1], plan.projections, plan.tables)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    own, hits = grid.keys(vectors, 0)[:, :, 0], 0
    for q in queries:
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.argpartition(scores, -5)[-5:]
        visited = grid.keys(vectors[q : q + 1], plan.probes)[0]
        hits += sum(any(own[b, t] in visited[t] for t in range(plan.tables)) for b in best)
    return hits / (5 * len(queries))


@pytest.mark.parametrize("clusters, most_met", [(2000, 0.2), (0, 20)])
def test_measured_plans_reach_their_recall(clusters, most_met):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((20_000, 32))
    if clusters:
        vectors = rng.standard_normal((clusters, 32))[np.arange(20_000) % clusters] + 0.2 * vectors
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.repeat(np.arange(200), 5)
    scores = unit[:200] @ unit.T
    scores[np.arange(200), np.arange(200)] = -2
    nearest = np.argpartition(scores, -5, axis=1)[:, -5:].ravel()
    plan = vector_search.cheapest_plan(vectors[asked], vectors[nearest], vectors[-1000:], 20_000, 400)
    assert plan.met < most_met
    assert _recall(vectors, plan, range(1000, 1200)) >= 0.9


@pytest.mark.parametrize("n", [0, 1, 3])
def test_nearest_of_few_vectors(spark, n):
    rows = [(i, [1.0, float(i)]) for i in range(n)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, n))


def test_archives_return_what_was_written(spark, scratch):
    rng = random.Random(6)
    html = [f"<html><p>{sentence(rng, 40)} é</p></html>" for _ in range(50)]
    rows = [(i, f"http://h/{i}", html[i % 50]) for i in range(70)] + [(100, None, None), (101, "u\n", ""), (None, "u", "own")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    read = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"{scratch}/warc")).collect()}
    assert len(read) == len(rows)
    for page_id, _, text in rows:
        first = next((p for p, _, t in rows if (t or "") == (text or "")), None)
        assert read[page_id].refers_to == (first if first != page_id else None)
        assert read[page_id].html == ((text or "") if first == page_id else None)
        assert read[page_id].payload_bytes == len((text or "").encode())


def test_archive_without_enough_for_a_dictionary():
    out = io.BytesIO()
    warc.write_archive(out, iter([warc.record(1, "u", b"x", "00" * 20, None)]))
    out.seek(0)
    (headers, block), = warc.read_archive(out)
    assert headers["WARC-Type"] == "response" and block.endswith(b"x")


def test_long_white_space_has_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, fast = Tokenizer.from_file(path), packing.TokenBytes(open(path, encoding="utf-8").read())
    for text in (" " * 1_000_000 + "end", "a" + "\n" * 999 + "b", "a\n" * 1000, "x" * 200_000):
        assert np.frombuffer(fast.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_docs, path).collect()
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 1024
    single = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id not in (None, 3, 5)}
    for doc_id, text in single.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert packing.pack_documents(no_docs, path).count() == 0


def test_pipeline_stages_keep_their_columns(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, "")
            assert result.columns == docs.columns, name
            assert result.count() <= 2 * docs.count()
    assert spark.createDataFrame([], SCHEMA).schema == no_docs.schema
