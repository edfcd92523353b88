"""Near-duplicates, mixing, packing, search and fingerprints on rows made up for these tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelens.functions.components import connected_components
from forgelens.llm import batches, fingerprints, mixing, near_duplicates, packing, stages, vector_search
from forgelens.llm.tokens import Encoder, tokenizer_path


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_near_duplicates_match_pairwise_comparison(spark):
    rng, texts = random.Random(3), []
    for size in (8, 60, 200, 200, 400):
        base = words(rng, size)
        edited = base.copy()
        edited[size // 2] = "changed"
        texts += [" ".join(base), " ".join(base).upper() + "!", " ".join(edited), " ".join(words(rng, size))]
    texts += [None, None, "", "...", "two words", "Two words.", "x " * 20_000]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert len(found) == len(texts)

    def runs(text):
        w = near_duplicates.WORD.findall((text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for a, b in itertools.combinations(range(len(texts)), 2):
        one, other = runs(texts[a]), runs(texts[b])
        likeness = len(one & other) / max(1, len(one | other))
        if likeness >= 0.9 or likeness < 0.7:
            assert (found[a] == found[b]) == (likeness >= 0.9), (a, b, likeness)


def test_near_copies_within_one_template_are_found(spark):
    rng, texts = random.Random(12), []
    template = words(rng, 200)
    for _ in range(150):
        own = words(rng, 36)
        texts += [" ".join(template + own), " ".join(template + own[:-18] + words(rng, 18))]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert sum(found[i] == found[i + 1] == i for i in range(0, 300, 2)) >= 148
    assert len(set(found.values())) >= 150


def test_links_within_a_large_group_of_near_copies_grow_with_its_size(spark):
    rng, texts = random.Random(4), []
    template = words(rng, 200)
    for _ in range(400):  # most of these made-up copies are less than 0.8 similar
        copy = template.copy()
        for at in rng.sample(range(200), 5):
            copy[at] = f"own{rng.random()}"
        texts.append(" ".join(copy))
    hashes, shares = near_duplicates._Hashes(), np.full(near_duplicates.CELLS, 0.01, dtype=np.float32)
    docs = [near_duplicates.weighted(near_duplicates.shingles(t, hashes), shares) for t in texts]
    for threshold in (0.6, 0.7, 0.8):
        links = near_duplicates.joining_links(list(range(400)), docs, threshold)
        assert len(links) < 400
        rows = spark.createDataFrame(links or [(0, 0)], "a long, b long")
        near = [(i, j) for i, j in itertools.combinations(range(400), 2) if near_duplicates.similarity(docs[i], docs[j]) >= threshold]
        every = spark.createDataFrame(near or [(0, 0)], "a long, b long")
        assert sorted(connected_components(rows).collect()) == sorted(connected_components(every).collect())


def test_members_still_apart_meet_whatever_their_number(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LOT", 1_000)
    rows = [(1, i, i % 7 if i < 30 else 0, 10) for i in range(60)] + [(2, 1, 1, 10), (2, 2, 2, 5_000)]
    members = spark.createDataFrame(rows, "band bigint, first bigint, root bigint, size int")
    met = {}
    for row in near_duplicates.meetings(members).collect():
        met.setdefault((row["band"], row["meeting"]), []).append((row["first"], row["root"]))
    together = {(band, *sorted((a, b))) for (band, _), docs in met.items() for (a, p), (b, q) in itertools.combinations(docs, 2) if p != q}
    assert together == {(x[0], x[1], y[1]) for x, y in itertools.combinations(rows, 2) if x[0] == y[0] and x[2] != y[2]}
    assert max(map(len, met.values())) < 30


def test_different_texts_of_one_template_may_share_a_key(spark):
    rng = random.Random(8)
    template = words(rng, 200)
    rows = [(i // 2, " ".join(template + words(rng, 60))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, rows[7][1] + " end")], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == 61
    assert {r["class_id"] for r in found if r["doc_id"] in (3, 99)} == {3}


def test_buckets_do_not_repeat_long_keys(spark, monkeypatch):
    rng, kept = random.Random(9), []
    texts = [" ".join(words(rng, 80)) for _ in range(20)]
    rows = [(f"{i:02}{'k' * 500}", t) for i, t in enumerate([*texts, *[f"{t} end" for t in texts]])]

    def measured(session, frame, materialized=near_duplicates.materialized):
        out = materialized(session, frame)
        strings = [F.coalesce(F.length(c), F.lit(0)) for c, kind in out.dtypes if kind == "string"]
        kept.append(out.agg(F.sum(sum(strings, F.lit(0)))).first()[0] or 0)
        return out

    monkeypatch.setattr(near_duplicates, "materialized", measured)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id string, text string"))
    assert {r["doc_id"][:2]: r["class_id"][:2] for r in found.collect()} == {f"{i:02}": f"{i % 20:02}" for i in range(40)}
    assert max(kept) <= 2 * sum(len(key) for key, _ in rows)


def test_workers_remember_a_limited_number_of_words():
    hashes = near_duplicates._Hashes()
    most = 0
    for i in range(250_000):
        assert hashes[f"w{i}"] == near_duplicates.xxhash.xxh64_intdigest(f"w{i}")
        most = max(most, len(hashes))
    assert most <= 100_000


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(table(spark, ["a"]).limit(0)).count() == 0


def test_samples_agree_as_often_as_the_similarity():
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    agree = []
    for at in range(0, 3000, 150):
        one, other = np.sort(ids[at:at + 120]), np.sort(ids[at + 30:at + 150])
        same = np.ones(120, dtype=np.float32)
        agree.append((near_duplicates.samples(one, same) == near_duplicates.samples(other, same)).mean())
    assert abs(np.mean(agree) - 90 / 150) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def placed_blocks(scales, slots):
    blocks = scales.select("source", F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") * slots + 3))).alias("n"))
    return mixing.with_slots(blocks, "source", "n", scales, "slot").where(F.col("slot") < slots).collect()


def test_thousands_of_sources_keep_their_exact_weights(spark):
    weights = np.array([0.9, *np.random.default_rng(1).random(2_999) * 0.1 / 1_500])
    weights /= weights.sum()
    scales = spark.createDataFrame([(str(i), float(w)) for i, w in enumerate(weights)], "source string, weight double")
    placed = sorted((r["slot"], int(r["source"])) for r in placed_blocks(scales, 50_000))
    assert [slot for slot, _ in placed] == list(range(50_000))
    seen = np.zeros(len(weights))
    for slot, source in placed:
        seen[source] += 1
        if slot % 50 == 0:
            assert np.abs(seen - weights * (slot + 1)).max() < 2


@pytest.mark.parametrize("weights", [[21, 24, 37, 3, 39, 32], [5], [1, 1], np.random.default_rng(2).random(3_000).tolist()])
def test_a_period_keeps_every_source_within_one_block(weights):
    shares = mixing.whole_shares(weights)
    assert sum(shares) == mixing.PERIOD and np.abs(np.array(shares) - np.array(weights) / sum(weights) * mixing.PERIOD).max() <= 1
    slots = mixing.earliest_deadlines(shares)
    assert sorted(s for own in slots for s in own) == list(range(mixing.PERIOD))
    for share, own in zip(shares, slots, strict=True):  # the deviation is largest just before and just after a block
        earned = np.array(own) * share / mixing.PERIOD
        assert (earned - np.arange(share) < 1).all() and (np.arange(1, share + 1) - earned - share / mixing.PERIOD < 1).all()


def test_sources_stay_within_one_block_of_their_share(spark):
    sizes = {"a": 400, "b": 300, None: 200, "d": 100}
    rows = [(i, s, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, mix_slot string")
    mixed = mixing.mix_sources(docs, weights={"a": 4, "b": 3, "d": 1}, block_rows=5)
    assert mixed.count() == 1000
    scales = spark.createDataFrame([("a", 0.4), ("b", 0.3), (None, 0.2), ("d", 0.1)], "source string, weight double")
    slots = {r["slot"]: r["source"] for r in placed_blocks(scales, 100)}
    assert sorted(slots) == list(range(100))
    seen = dict.fromkeys(sizes, 0)
    for t in range(100):
        seen[slots[t]] += 1
        assert all(abs(seen[s] - sizes[s] / 1000 * (t + 1)) < 1 for s in sizes)
    blocks = mixed.groupBy("source", "mix_slot").count().where("count > 5").count()
    assert blocks == 0 and mixed.select("mix_slot", "mix_row").distinct().count() == 1000
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_moves_texts_once(spark, capsys):
    docs = spark.createDataFrame([(i, "text", "a" if i % 3 else None) for i in range(90)], "doc_id bigint, text string, source string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        mixed = mixing.mix_sources(docs, chunk_rows=10)
        mixed.explain("formatted")
        assert mixed.select("doc_id").distinct().count() == mixed.count() == 90
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\btext#", capsys.readouterr().out)) == 1


TEXTS = ["one two  three", None, "", " lead", "tail ", "a\n\nb \n c\td", "é' <|endoftext|> don't", "word " * 3000, "x" * 5000]


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_path())
    whole.encode_special_tokens = True
    default = Tokenizer.from_file(tokenizer_path())
    texts = [*TEXTS, "<|endoftext|>", "a <|endoftext|><|endoftext|> b  <|endoftext|>\n"]
    for library, encoder in ((whole, Encoder(tokenizer_path())), (default, Encoder(tokenizer_path(), special=True))):
        for text in texts * 2:
            ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
            assert ids == library.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(spark):
    encoder, ids = Encoder(tokenizer_path(), special=True), {}
    for i, text in enumerate(TEXTS):
        ids[i] = np.append(np.frombuffer(encoder.encode(text), dtype="<u4"), 0).astype("<u4")
    rows = packing.pack_documents(table(spark, TEXTS)).collect()
    for i, whole in ids.items():
        parts = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert [s for s, _, _ in parts] == list(range(0, len(whole), 1024))
        assert all(zlib.crc32(whole[s:s + n].tobytes()) == crc for s, n, crc in parts)
        assert sum(n for _, n, _ in parts) == len(whole)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in group:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
    assert packing.pack_documents(table(spark, TEXTS).limit(0)).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.array(random.Random(2).choices(range(1, 100), k=300))
    room, expected = [], np.zeros(300, dtype=int)
    for i in np.argsort(-lengths, kind="stable"):
        bin_ = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (bin_ == len(room))
        room[bin_] -= lengths[i]
        expected[i] = bin_
    assert (packing.first_fit_decreasing(lengths, 100)[0] == expected).all()


def test_batches_give_back_every_document(spark):
    rows = batches.packed_batches(table(spark, TEXTS), length=256).collect()
    encoder, parts = Encoder(tokenizer_path()), {}
    for r in rows:
        ids, places = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == len(places) == 256
        for key, start, low, high in zip(r["keys"], r["starts"], r["cu_seqlens"][:-1], r["cu_seqlens"][1:], strict=True):
            parts.setdefault(key, {})[start] = ids[low:high]
            assert places[low:high].tolist() == list(range(high - low))
    for i, text in enumerate(TEXTS):
        whole = np.concatenate([part for _, part in sorted(parts[i].items())]).tolist()
        assert whole == [*np.frombuffer(encoder.encode(text), dtype="<u4").tolist(), 50256]


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert batches.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


@pytest.mark.parametrize("k", [1, 4])
def test_top_k_equals_brute_force(spark, k):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(size=3).round(1)]) for i in range(60)]
    vectors += [(i, [1.0, 1.0, 1.0]) for i in range(60, 90)]  # ties
    vectors += [(90, None), (91, [1.0, None, 1.0]), (92, [1.0, float("nan"), 1.0]), (100, [float("inf")] * 3), (101, [1.0]), (102, [])]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    found = vector_search.top_k(frame, F.col("vec_id") % 10 == 0, k=k, query_rows=4, block_rows=16, bins=8)
    ints = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in vectors[:90]}
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:k]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.top_k(frame.limit(0), F.lit(True)).count() == 0
    two = vector_search.top_k(frame.where("vec_id in (60, 61)"), F.col("vec_id") == 60)
    assert [tuple(r) for r in two.collect()] == [(60, 1, 61, 3 * 65536)]


def test_top_k_of_repeated_keys(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0])] + [(i, [float(i), float(-i)]) for i in range(1, 8)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0, k=5)
    matches = sorted((r["rank"], r["vec_id"]) for r in found.collect())
    assert matches == sorted([(n, 8 - n) for n in range(1, 6)] * 2 + [(n, n) for n in range(1, 6)])


def test_next_document_and_fingerprints(spark):
    rng = random.Random(6)
    keys = [5, 3, 10**15, -4, 77, 12, 1, 2, 8, 9]
    texts = [" ".join(chr(97 + int(w[1])) + chr(97 + int(w[-1])) for w in words(rng, 30)) for _ in keys]
    texts[3], texts[4] = "", texts[5]
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts, strict=True)],
                                 "doc_id bigint, text string, next_text string")
    got = {r["doc_id"]: r for r in fingerprints.with_next_document(docs, "doc_id", ["text"], block_rows=1)
           .withColumn("edited", fingerprints.edited_text("text", "next_text")).collect()}
    order = sorted(zip(keys, texts, strict=True), reverse=True)
    for i, (key, text) in enumerate(order):
        following = order[(i + 1) % len(order)][1]
        third = len(text) // 3
        assert got[key]["next_text"] == following
        assert hashlib.sha256(got[key]["edited"].encode()).digest() == \
            hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).digest()
    lexicon = fingerprints.fit_lexicon(docs, rare=0.0, common=1.0)
    signed = {r["doc_id"]: r["s"] for r in docs.select("doc_id", fingerprints.signature("text", lexicon).alias("s")).collect()}
    assert signed[77] == signed[12] and len({tuple(s) for s in signed.values()}) == len(keys) - 1
    assert fingerprints.with_next_document(docs.limit(0), "doc_id", ["text"]).count() == 0


def test_every_lexicon_term_counts_in_the_fingerprint(spark):
    terms = ["".join(chr(97 + int(d)) for d in f"{i:03}") for i in range(200)]
    docs = table(spark, [" ".join(terms)] * 2 + [" ".join(terms[:i] + terms[i + 1:]) for i in range(200)])
    lexicon = fingerprints.fit_lexicon(docs, rare=0.0, common=1.0)
    signed = docs.select(fingerprints.fingerprint(fingerprints.signature("text", lexicon)).alias("f"))
    assert lexicon == sorted(terms) and signed.distinct().count() == 201


def test_repeated_ids_and_rows_lose_no_document(spark, tmp_path):
    rng = random.Random(8)
    one, two, three = (" ".join(words(rng, 60)) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, one), (None, " ".join(words(rng, 60)))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = stages.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (2, two), (3, three), (0, rows[-1][1])])


def test_repeated_rows_are_packed_in_groups_of_bounded_size(spark):
    docs = table(spark, []).union(spark.range(4_000).select(F.lit(7).cast("long"), F.lit("the same row")))
    packed = packing.pack_documents(docs, group_documents=500)
    groups = packed.groupBy(F.shiftright("sequence_id", 32).alias("group")).count().collect()
    assert sum(r["count"] for r in groups) == 4_000
    assert len(groups) == 8 and max(r["count"] for r in groups) < 700


def test_sequences_follow_the_mixed_order(spark, tmp_path):
    docs = spark.range(6_000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang",
                                         "if(id < 5000, 'large', 'small') as source", "1L as n_chars")
    stages.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    packed = stages.pack_sequences(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    small = packed.groupBy(F.shiftright("sequence_id", 32).alias("part")).agg(
        F.count("*").alias("n"), F.avg((F.col("doc_id") >= 5000).cast("int")).alias("small")).orderBy("part").collect()
    target = 1000 ** 0.7 / (1000 ** 0.7 + 5000 ** 0.7)
    assert [r["n"] for r in small] == [1_000] * 6
    assert all(abs(r["small"] - target) < 0.04 for r in small[:4]) and small[5]["small"] == 0


def test_pipeline_keeps_one_copy_and_hides_personal_data(spark, tmp_path):
    import corpus_pipeline
    rng, rows = random.Random(9), []
    for i in range(30):
        rows.append((i, " ".join(words(rng, 40)).replace("w", "the "), "en", f"s{i % 3}", 1))
    rows += [(30, rows[0][1], "en", "s0", 1), (31, "mail me at a.b@c.example.org the day", "en", None, 1),
             (32, None, None, None, None), (33, "123 456", "en", "s1", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == stages.COLUMNS
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(kept) == [*range(30), 31] and "[EMAIL]" in kept[31]
