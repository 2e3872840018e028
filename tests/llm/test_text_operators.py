import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchlab.llm import (fingerprints, host_rules, language_model, mixing, near_duplicates, packing,
                          toxicity, training_order, words)
from pitchlab.llm.tokens import TextEncoder, vocabulary_path
from pitchlab.session import small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def small_words(text):
    return (text or "").encode().translate(LOWER).split()


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_word_hashes_follow_the_words():
    texts = [b"The cat  the\tCAT", b"", b"caf\xc3\xa9 the", b"a" * 3_000_000 + b" the"]
    seen = {}
    for begin, end, found in words.word_batches(texts):
        hashes = found.hashes()
        for i in range(end - begin):
            own = hashes[found.first[i]:found.first[i + 1]].tolist()
            expected = texts[begin + i].lower().split()
            assert len(own) == len(expected)
            for word, h in zip(expected, own):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_language_model_counts_and_base_score(odd_docs):
    train = F.col("doc_id") % 3 != 0
    got = language_model.score_texts(odd_docs, train).collect()
    rows = [(r.doc_id, small_words(r.text) + [None]) for r in odd_docs.collect()]
    counts = Counter(w for i, ws in rows if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = {i: (len(ws), sum(counts[w] > 0 for w in ws),
                    sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)) for i, ws in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*expected[r.doc_id][:2], n)
        assert r.base_score == pytest.approx(expected[r.doc_id][2])
        assert r.score < 0


def test_language_model_beats_single_words_on_held_out_text(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    held = F.col("doc_id") % 7 == 2
    row = language_model.score_texts(docs, ~held).filter(held).agg(
        F.sum("score"), F.sum("base_score")).first()
    assert row[0] > 0.95 * row[1]


def test_language_model_learns_from_any_block(spark):
    block = F.pmod(F.xxhash64("doc_id"), F.lit(language_model.MIN_BLOCKS))
    docs = spark.range(40).withColumnRenamed("id", "doc_id").filter(block != 0).withColumn(
        "text", F.lit("the ferry stayed in the harbour until noon"))
    for r in language_model.score_texts(docs, F.lit(True)).collect():
        assert r.score > r.base_score


def test_language_model_without_training_text(odd_docs, no_docs):
    got = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert all(r.train_tokens == r.n_known == 0 and r.score == r.base_score == 0 for r in got)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_mixture_weights_by_expectation_maximisation():
    # In bucket 3, tokens are either well predicted by the words before or unknown.
    cells = np.array([[3, 32 * 4 + 40], [3, -1]])
    weights = language_model.fit_weights(cells, np.array([90, 10]), 1)
    assert weights[3] == pytest.approx([0.1, 0.9], abs=0.01)
    assert weights[0].tolist() == [1, 0] and np.allclose(weights[5], weights[3])


def test_host_measures_match_brute_force(odd_docs):
    text = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in host_rules.screen(odd_docs).collect():
        ws = WORD.findall(text[r.doc_id])
        runs = Counter(tuple(ws[i:i + 5]) for i in range(len(ws) - 4))
        repeated = {i + k for i in range(len(ws) - 4) for k in range(5) if runs[tuple(ws[i:i + 5])] > 1}
        lines = [x for x in text[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text[r.doc_id]))
        assert r.base_failed == (len(ws) < 10 or 100 * len(repeated) > 20 * len(ws))
        assert not (r.kept and r.base_failed)


def test_bad_host_loses_documents_that_break_soft_rules(spark):
    clean = " ".join(f"plain{i}" for i in range(60))
    noisy = " ".join(f"w{i}###" for i in range(60))
    rows = [(i, noisy if i % 10 else clean, "bad") for i in range(300)]
    rows += [(1000 + i, clean if i % 10 else noisy, "good") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    kept = {r.doc_id for r in host_rules.screen(docs).filter("kept").collect()}
    assert kept == {i for i, t, s in rows if s == "good" or t == clean}
    assert {r.doc_id for r in host_rules.keep_good(docs).collect()} == kept


def test_few_documents_are_drawn_towards_the_prior():
    a, b = host_rules.beta_prior(1000, 100, 20, 1000 * (0.01 + 0.002))
    assert a / (a + b) == pytest.approx(0.1)
    assert (3 + a) / (3 + a + b) < 0.9
    assert host_rules.beta_prior(0, 0, 0, 0.0) == (1.0, 1.0)


def test_mix_reaches_targets(spark, mid_dir, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    mixed = mixing.mix_table(docs, (5.0, 2.0, 1.0), 1.5)
    rows = mixed.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        by_source.setdefault(r.source, []).append(r)
    assert sum(m[0].target for m in by_source.values()) == pytest.approx(1.5 * total)
    for members in by_source.values():
        largest = max(r["size"] for r in members)
        assert abs(sum(r.taken for r in members) - members[0].target) <= largest
        assert members[0].target <= 2 * members[0].source_size
    again = {r.doc_id: r.taken for r in mixing.mix_table(docs, (5.0, 2.0, 1.0), 1.5).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    odd = mixing.mix_table(odd_docs, (5.0, 2.0, 1.0), 1.5)
    assert odd.count() == odd_docs.count()
    copies = odd.filter("size > 0").dropDuplicates(["doc_id"]).select(
        "doc_id", F.expr("taken div size").alias("n"))
    repeats = mixing.mix_documents(odd_docs, (5.0, 2.0, 1.0), 1.5).groupBy("doc_id").count()
    sizes = {r.doc_id: r.n for r in copies.filter("n > 0").collect()}
    got = {r.doc_id: r["count"] for r in repeats.collect()}
    assert {k: got.get(k) for k in sizes if k != 8} == {k: n for k, n in sizes.items() if k != 8}
    assert mixing.mix_table(no_docs, (1.0,), 1.5).count() == 0


def test_mix_of_many_small_sources_full_of_symbols(spark):
    # Texts made up for the test.
    rows = [(i, "## $$ " * (1 + i % 9) + "word", f"s{i % 300:03}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    source = {i: s for i, _, s in rows}
    taken, target, largest = Counter(), {}, Counter()
    for r in mixing.mix_table(docs, (5.0, 2.0, 1.0), 1.5).collect():
        s = source[r.doc_id]
        taken[s] += r.taken
        target[s], largest[s] = r.target, max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_fingerprints_ignore_order_and_allow_updates(spark):
    df = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nc", "b")], "x STRING, y STRING, z STRING, w STRING")
    x, y, z, w = (fingerprints.multiset_sum(fingerprints.paragraphs(F.col(c))) for c in "xyzw")
    row = df.select((x == y).alias("order"), (fingerprints.add(z, w) == x).alias("insert"),
                    (fingerprints.remove(x, w) == z).alias("delete"), (x == z).alias("other")).first()
    assert tuple(row) == (True, True, True, False)


@pytest.mark.parametrize("size", [4, 40, 400, 1500])
def test_likeness_does_not_fade_with_length(spark, size):
    own = [f"paragraph {i}" for i in range(size)]
    other = own[:size // 2] + [f"changed {i}" for i in range(size - size // 2)]
    x, y = (fingerprints.multiset_sum(F.col(c)) for c in "xy")
    df = spark.createDataFrame([(own, other)], "x ARRAY<STRING>, y ARRAY<STRING>")
    lanes = df.select(x.alias("x"), y.alias("y"))
    assert lanes.select(fingerprints.likeness(F.col("x"), F.col("y"))).first()[0] == pytest.approx(1 / 3, abs=0.06)


def test_long_texts_without_a_common_paragraph_are_unlike(spark):
    def text(side):
        return F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.concat(F.lit(side), i.cast("string")))

    df = spark.createDataFrame([(2000,), (5000,), (10000,)], "n INT").repartition(3).select(
        fingerprints.multiset_sum(text("own ")).alias("x"), fingerprints.multiset_sum(text("other ")).alias("y"))
    assert max(r[0] for r in df.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()) < 0.1


def test_edited_copies(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    text = sorted(texts_of(docs).items())
    got = {r.doc_id: r for r in fingerprints.with_edits(docs).collect()}
    assert len(got) == len(text)
    for k, (i, own) in enumerate(text):
        following, half = text[(k + 1) % len(text)][1], len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(own) and 0 <= got[i].near_edited <= 1
    assert got[1].fingerprint == got[2].fingerprint != got[3].fingerprint
    assert got[1].near_next == 1.0
    assert fingerprints.with_edits(no_docs).count() == 0


def test_neighbours_across_slices(spark):
    df = spark.range(0, 500, 7).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    got = {r.k: r.next_v for r in fingerprints.beside_next(df, "k", ["v"], rows_per_slice=9).collect()}
    ids = list(range(0, 500, 7))
    assert got == {i: 2 * j for i, j in zip(ids, ids[1:] + ids[:1])}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_slots_are_a_permutation(size):
    slots = training_order.permute(np.arange(size), size, key=5)
    assert sorted(slots.tolist()) == list(range(size))
    if size == 1000:
        assert slots.tolist() != training_order.permute(np.arange(size), size, key=6).tolist()


def test_training_order_round_trip(odd_docs, no_docs, scratch):
    path = vocabulary_path("word_bpe_49k.json")
    rows = training_order.write_training_order(odd_docs, path, 3, 64, stride=100, path=scratch).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all(r.shard == r.slot // 100 and len(r.ids) == 128 for r in rows)
    got = Counter()
    for r in rows:
        got.update(np.frombuffer(r.ids, dtype="<u2")[:r.n_tokens].tolist())
    expected, encoder = Counter(), TextEncoder(path)
    for r in odd_docs.collect():
        expected.update(encoder._whole(r.text or "") + [1])
    assert got == expected
    rest = training_order.read_from(odd_docs.sparkSession, f"{scratch}/shards", 150, stride=100)
    assert {r.slot for r in rest.collect()} == set(range(150, len(rows)))
    assert training_order.write_training_order(no_docs, path, 3).count() == 0


def test_packing_holds_every_token_once(odd_docs, no_docs):
    path = vocabulary_path("word_bpe_49k.json")
    rows = packing.pack(odd_docs, path, capacity=256, open_windows=4).collect()
    sequences, pieces = {}, Counter()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert sum(sum(r.length for r in m) < 256 for m in sequences.values()) <= 2
    for r in rows:
        pieces[r.doc_id, r.start, bytes(r.ids)] += 1
    encoder = TextEncoder(path)
    for r in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted((start, ids, n) for (i, start, ids), n in pieces.items() if i == r.doc_id)
        ids = np.concatenate([np.frombuffer(x, dtype="<u4") for _, x, _ in own]).tolist()
        assert ids == encoder._whole(r.text or "") + [1]
        assert all(n == (2 if r.doc_id == 8 else 1) for *_, n in own)
    assert packing.pack(no_docs, path).count() == 0


def test_encoder_without_word_boundaries():
    encoder = TextEncoder(vocabulary_path("byte_bpe_50k.json"))
    text = "It's a  test, é."
    assert not encoder.by_word
    assert encoder.encode([text.encode()])[0].tolist() == encoder._whole(text)


def test_toxicity_on_held_out_texts(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.col("doc_id") % 4 == 2
    model = toxicity.learn(docs, labels.filter(~held))
    rows = toxicity.score(docs.join(labels.filter(held), "doc_id"), model).select("toxic", "score").collect()
    caught = sum(r.toxic == 1 and r.score >= 0.3 for r in rows)
    assert caught >= 0.85 * sum(r.toxic == 1 for r in rows)
    assert caught >= 0.85 * sum(r.score >= 0.3 for r in rows)
    odd = toxicity.score(odd_docs, model).collect()
    assert all(0 <= r.score < 0.3 for r in odd if not r.text)
    none = toxicity.learn(docs, labels.filter("false"))
    assert toxicity.score(odd_docs, none).filter("score > 0.01").count() == 0


def test_toxicity_trains_on_telling_words_only(spark, monkeypatch):
    # Texts made up for the test: 60 words that all share, one that only toxic ones have.
    shared = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(i, shared + (" vile" if i % 10 == 0 else "")) for i in range(200)], "doc_id long, text string")
    entries, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda found, *rest: entries.append(len(found)) or train(found, *rest))
    model = toxicity.learn(docs, docs.selectExpr("doc_id", "CAST(doc_id % 10 = 0 AS INT) AS toxic"))
    assert 0 < entries[0] <= 20 * 5  # a word and its beginnings, in 20 texts
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert min(scores[i] for i in range(0, 200, 10)) > max(scores[i] for i in range(200) if i % 10)


def test_toxicity_learns_from_balanced_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    toxic = labels.filter("toxic = 1")
    balanced = toxic.unionByName(labels.filter("toxic = 0").orderBy("doc_id").limit(toxic.count()))
    held = F.col("doc_id") % 4 == 2
    model = toxicity.learn(docs, balanced.filter(~held))
    rows = toxicity.score(docs.join(balanced.filter(held), "doc_id"), model).select("toxic", "score").collect()
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in rows)
    assert right >= 0.85 * len(rows)


def brute_groups(texts, n):
    sets = {}
    for i, t in texts.items():
        ws = small_words(t)
        sets[i] = {tuple(ws[k:k + n]) for k in range(max(1, len(ws) - n + 1))} if ws else set()
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


def test_near_duplicates_match_brute_force(spark, small_dir, odd_docs, no_docs):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for docs in (odd_docs, table):
        expected, sets = brute_groups(texts_of(docs), 4)
        got = near_duplicates.groups(docs, words=4).collect()
        assert len(got) == docs.count()
        for r in got:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.groups(no_docs).count() == 0


@pytest.mark.parametrize("n_groups, n_variants, most_edits", [(20, 20, 4), (1, 600, 7)])
def test_near_duplicates_without_the_original(spark, n_groups, n_variants, most_edits):
    # Texts made up for the test: edited variants of a text that is not in the table.
    rng = np.random.default_rng(11)
    texts = {}
    for g in range(n_groups):
        for _ in range(n_variants):
            ws = [f"g{g}w{k}" for k in range(100)]
            for k in rng.integers(0, 100, rng.integers(1, most_edits + 1)):
                ws[k] = f"edit{rng.integers(1 << 40)}"
            texts[len(texts)] = " ".join(ws)
    expected, _ = brute_groups(texts, 4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    got = {r.doc_id: r.component_id for r in near_duplicates.groups(docs, words=4).collect()}
    assert got == expected


def test_near_duplicates_hand_few_texts_to_python_at_once(spark, odd_docs, monkeypatch):
    key, seen, write = "spark.sql.execution.arrow.maxRecordsPerBatch", [], near_duplicates.stage
    before = spark.conf.get(key)

    def stage(df, job):
        seen.append(int(spark.conf.get(key)))
        return write(df, job)

    monkeypatch.setattr(near_duplicates, "stage", stage)
    near_duplicates.groups(odd_docs)
    assert seen and max(seen) <= 512
    assert spark.conf.get(key) == before


def test_small_batches_last_as_long_as_asked(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    def largest():
        return max(r.n for r in spark.range(0, 1000, 1, 1).mapInArrow(sizes, "n long").collect())

    with small_batches(spark, 100):
        assert largest() == 100
        with small_batches(spark, 300):  # smaller ones that are set already stay
            assert largest() == 100
    assert largest() == 1000


def test_components_of_a_long_chain(spark):
    from pitchlab.llm.components import components
    chain = spark.range(1, 40).selectExpr("id AS u", "id + 1 AS v")
    other = spark.createDataFrame([(100, 101), (102, 101)], "u LONG, v LONG")
    got = {r.node: r.component for r in components(chain.unionByName(other)).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}
