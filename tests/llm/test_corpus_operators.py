"""The corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    components,
    line_dedup,
    neighbours,
    packing,
    pieces,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_filters,
)
from strata.llm.suffix_order import suffix_array

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string, Slot int, kept string"
PASSAGE = " ".join(f"shared{i} passage" for i in range(30))


def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["tree", "river", "Stone", "cloud,", "été", "straße.", "日本", "run", "it's", "42"]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(12, 60))) for _ in range(30)]
    return [None, "", " \n\t ", "word", *made, made[0], made[0], made[1] + "\n" + PASSAGE, PASSAGE + " " + made[2],
            "\n".join(made[3:6]), "\n".join([made[9], *made[3:6]]), " ".join(made) * 40, "x" * 5000, "a <|endoftext|> b\x00  c"]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated and null ids, null groups, and columns named like those that the operators add."""
    rows = [(None if i == 7 else i // 2 * 2 if i > 40 else i, t, None if i % 9 == 0 else "en", "s", "x", "y", 1, "z")
            for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def apply_all(docs, spark):
    rules = spark.createDataFrame(url_filters.CRAWL_RULES, url_filters.RULE_COLUMNS)
    labelled = docs.withColumn("toxic", (F.length("text") % 2).cast("int"))
    model = toxicity.learn(labelled, "text", "toxic", F.col("doc_id") % 3 == 0)
    return {
        "toxicity": toxicity.score_texts(docs, "text", model),
        "lines": line_dedup.drop_repeated_lines(docs, "text", "doc_id"),
        "urls": url_filters.judge_urls(docs, rules, "text"),
        "shards": sharding.assign_shards(docs, "doc_id", 4),
        "quality": quality_rules.judge(quality_rules.measure(docs)),
        "passages": substring_dedup.drop_repeated_passages(docs, "text"),
        "prints": simhash.add_fingerprints(docs, "text"),
        "ids": pieces.encode_texts(docs, "text", MODEL),
    }


def test_odd_rows_and_clashing_columns_keep_every_row(docs, spark):
    for name, result in apply_all(docs, spark).items():
        assert len(result.collect()) == docs.count(), name
        assert len({c.lower() for c in result.columns}) == len(result.columns), name


def test_empty_tables_stay_empty(docs, spark):
    for name, result in apply_all(docs.where("false"), spark).items():
        assert result.collect() == [], name
    assert packing.packed_sequences(docs.where("false"), "doc_id", "text", TOKENIZER).collect() == []
    vectors = spark.createDataFrame([], "id long, v array<float>")
    assert neighbours.nearest(vectors, vectors, "id", "v").collect() == []


def test_toxic_words_are_found_in_texts_not_seen(spark):
    rng = random.Random(1)
    clean = [f"calm{rng.randint(0, 60)}" for _ in range(400)]
    rows = [(i, " ".join(rng.choices(clean, k=60) + (["nastyword", "vileword"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.learn(table.where("id < 400"), "text", "toxic", F.col("id") % 5 == 0)
    scored = toxicity.score_texts(table.where("id >= 400"), "text", model).collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in scored]) > 0.97
    found = next(r for r in scored if r["toxic"])
    assert any(p["first_word"] <= 60 <= p["last_word"] for p in found["passages"])


def test_weaker_passages_after_a_peak_are_found(monkeypatch):
    scores = {"vile": 9, "calm": -8, "nasty": 7, "mild": -5, "rude": 4}
    monkeypatch.setattr(toxicity.ToxicityModel, "word_scores", lambda self, words: np.array(
        [scores.get(w, 0) * toxicity.STEPS for w in words], np.int64))
    model = toxicity.ToxicityModel(np.zeros(1), np.zeros(1), 0.5)
    _, text, first, last, sums = model.segments(pa.array(["vile calm nasty mild rude", "calm", "rude mild nasty rude"]))
    assert list(zip(text, first, last, sums)) == [(0, 0, 0, 9), (0, 2, 2, 7), (0, 4, 4, 4), (2, 0, 0, 4), (2, 2, 3, 11)]


def test_repeated_line_runs_go_and_the_first_stays(spark):
    run = "one two three four\nfive six seven eight"
    rows = [(1, f"start here\n{run}\nthe end"), (2, f"{run}\nsomething new"), (3, "the end\nstart here"), (4, None)]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("something new", 2), 3: (rows[2][1], 0), 4: (None, 0)}


def test_short_footers_stay_only_in_the_first_text(spark):
    rows = [(i, f"Yes\nstory number {i} begins\nAll rights reserved.") for i in range(20)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        i: t if i == 0 else f"Yes\nstory number {i} begins" for i, t in rows}


def test_packing_holds_every_id_once_with_little_padding(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences = packing.packed_sequences(docs, "doc_id", "text", TOKENIZER, 256).collect()
    want = Counter(i for r in docs.collect() for i in [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1])
    assert Counter(int(i) for s in sequences for i in np.frombuffer(s["ids"], "<u4")) == want
    assert all(s["n_tokens"] == len(s["ids"]) // 4 <= 256 for s in sequences)
    assert len(sequences) <= sum(want.values()) / 256 * 1.1 + 1


def test_word_by_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    tokenizer, own = Tokenizer.from_file(TOKENIZER), [t or "" for t in texts()]
    ids, starts = packing.WordEncoder(TOKENIZER).encode(pa.array(own))
    for i, text in enumerate(own):
        assert ids[starts[i]:starts[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:40]


def test_url_rules(spark):
    cases = {"https://WWW.Example.com/en/a?b": "allow", "http://m.example.com/en/": "block", "http://example.com/de/": "allow",
             "http://a.b.net/fr/x": "block", "http://net/es/": "block", "http://net/es": "allow", "no address": "allow",
             "http://notexample.com/en/": "allow", None: "allow"}
    rules = spark.createDataFrame(url_filters.CRAWL_RULES, url_filters.RULE_COLUMNS)
    got = url_filters.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules).collect()
    assert {r["url"]: r["verdict"] for r in got} == cases


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.arange(20_000, dtype=np.int64) * 2654435761
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    moved = before != after
    assert set(after[moved]) == {8} and 0.09 < moved.mean() < 0.13
    assert np.bincount(before).min() > 2200


def test_slots_are_gapless(docs):
    slots = {}
    for r in sharding.assign_shards(docs, "doc_id", 3).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts_equal_plain_python(docs):
    import re

    for r in quality_rules.measure(docs.drop("kept")).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_far_outliers_fail_and_usual_texts_stay(spark):
    rng = random.Random(2)
    plain = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(40)) for _ in range(300)]
    rows = [(i, t, "en", "s") for i, t in enumerate(plain)] + [(999, " ".join(f"{w}%%%" for w in plain[0].split()), "en", "s")]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, "id long, text string, lang string, source string")))
    assert [r["id"] for r in judged.where("not kept").collect()] == [999]


def test_texts_moderately_full_of_symbols_fail(spark):
    rng = random.Random(9)
    plain = [[f"word{rng.randint(1000, 9999)}" for _ in range(40)] for _ in range(300)]
    menus = [" | ".join(" ".join(words[i:i + 2]) for i in range(0, 40, 2)) + " | " * 10 for words in plain[:5]]
    rows = [(i, t, "en", "s") for i, t in enumerate([*map(" ".join, plain), *menus])]
    measured = quality_rules.measure(spark.createDataFrame(rows, "id long, text string, lang string, source string"))
    assert all(0.08 < r["n_symbols"] / r["word_chars"] < 0.12 for r in measured.where("id >= 300").collect())
    assert {r["id"] for r in quality_rules.judge(measured).where("not kept").collect()} == set(range(300, 305))


def test_suffixes_sort_like_slices():
    rng = np.random.default_rng(3)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


@pytest.mark.parametrize("largest", [8000, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, largest):
    monkeypatch.setattr(substring_dedup, "LARGEST_GROUP", largest)
    data = [(r["text"] or "").encode() for r in docs.collect()]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    assert Counter(bytes(r["kept"]) for r in substring_dedup.drop_repeated_passages(docs, "text").collect()) == Counter(want)


def test_only_characters_cut_in_half_go(spark):
    # Made up: replacement characters as in badly decoded pages, and letters that share only their last byte.
    rows = [(1, f"left \ufffd \u00e9{PASSAGE}1", 0), (2, f"\u0129{PASSAGE}2", 0), (3, "whole \ufffd text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in got} == {1: ("left \ufffd 1", 8), 2: ("2", 1), 3: ("whole \ufffd text", 12)}


def test_fingerprint_bits_follow_most_shingles():
    text = "The quick  brown fox\tjumps over THE lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_near_fingerprints_are_grouped_like_brute_force(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)})
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = [(i, int(np.uint64(v).astype(np.int64))) for i, v in enumerate(values)]
    got = simhash.group_near_duplicates(spark.createDataFrame(rows, "id long, fingerprint long"), "id").collect()
    assert {r["id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_one_near_duplicate_stays(docs):
    kept = simhash.drop_near_duplicates(docs, "text", "doc_id")
    prints = {simhash.fingerprint(r["text"]) for r in docs.collect()}
    assert 0 < kept.count() <= len(prints)


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a != 99")
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert got == {i: 0 if i < 100 else 100 for i in range(201)}


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    points = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.4).astype(np.float32)
    points[100:130] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    got = {}
    for r in neighbours.nearest(table, table.where("id % 100 = 0"), "id", "v").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    hits = []
    for q in range(0, 3000, 100):
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits.append(len(set(want) & set(got[q])) / 10)
    assert len(got) == 30 and np.mean(hits) >= 0.9


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 10)
    points = np.random.default_rng(7).normal(size=(8000, 32))
    points /= np.sqrt((points ** 2).sum(axis=1))[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    got = {(r["query_id"], r["id"]) for r in neighbours.nearest(table, table.where("id % 100 = 0"), "id", "v").collect()}
    want = {(q, int(i)) for q in range(0, 8000, 100) for i in np.argsort(-(points @ points[q]))[1:11]}
    assert len(got & want) / len(want) >= 0.98


def test_queries_are_never_broadcast_with_the_blocks_they_read(spark):
    points = np.random.default_rng(8).normal(size=(500, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    plan = neighbours.nearest(table, table.where("id % 100 = 0"), "id", "v")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan.split("FlatMapCoGroupsInArrow", 1)[1]


def test_every_list_lies_whole_in_blocks_of_bounded_size():
    starts, ends = neighbours._blocks(np.array([0, 4, 3, 4, 25, 1, 0, 9, 2]), 10)
    assert list(zip(starts, ends)) == [(0, 3), (3, 4), (4, 5), (4, 5), (4, 5), (5, 8), (8, 9)]


def test_pieces_restore_every_text(docs):
    encoded = pieces.encode_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("original")), "original", MODEL)
    assert pieces.decode_texts(encoded, "ids", MODEL).where("text != original").count() == 0


def test_pieces_have_the_largest_score(tmp_path):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(8)
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, score=0, type=kind)
    words = {"▁", *"abc", *("▁" * rng.randint(0, 1) + "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60))}
    for piece in sorted(words):
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9), type=1)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    library, codec = SentencePieceProcessor(model_file=str(path)), pieces.PieceCodec(str(path))
    lines = ["".join(rng.choices("abc ", k=rng.randint(1, 25))) for _ in range(300)]
    ids, starts = codec.encode(lines)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == library.encode(lines)
    assert [codec.decode(i) for i in library.encode(lines)] == lines


def test_words_of_very_many_toxic_texts_get_finite_scores():
    words = ["vileword", "calmword", "other"]
    clean, toxic = np.zeros(toxicity.BUCKETS), np.zeros(toxicity.BUCKETS)
    toxic[toxicity._buckets(words)[0]], clean[toxicity._buckets(words)[1]] = 200_000, 200_000
    vile, calm, other = toxicity.ToxicityModel(clean, toxic, 0.1).word_scores(words) / toxicity.STEPS
    assert 10 < vile < 60 and -60 < calm < -10 and abs(other) < 1


def test_segments_equal_a_plain_search(monkeypatch):
    """Each maximal segment: from where the sum leaves zero to its peak, then again after the peak."""
    rng = random.Random(12)
    scores = {f"w{chr(97 + i)}": rng.randint(-6, 6) for i in range(20)}
    monkeypatch.setattr(toxicity.ToxicityModel, "word_scores", lambda self, words: np.array(
        [scores.get(w, 0) * toxicity.STEPS for w in words], np.int64))
    lines = [rng.choices(list(scores), k=rng.randint(1, 60)) for _ in range(200)]
    want = []
    for nth, words in enumerate(lines):
        at = 0
        while at < len(words):
            total, peak, first = 0, 0, None
            for i in range(at, len(words)):
                total += scores[words[i]]
                if total <= 0:
                    if first is not None:
                        break
                    total = 0
                elif first is None or total > peak:
                    first, peak, last = i if first is None else first, total, i
            if first is None:
                break
            want.append((nth, first, last, peak))
            at = last + 1
    _, text, first, last, sums = toxicity.ToxicityModel(np.zeros(1), np.zeros(1), 0.5).segments(pa.array([" ".join(w) for w in lines]))
    assert list(zip(text, first, last, sums)) == want


def test_the_pipeline_leaves_only_the_tables_of_its_last_stage(spark, docs, tmp_path, odd_dir):
    tables = os.path.join(spark.conf.get("spark.checkpoint.dir"), "strata-work")
    before = set(os.listdir(tables))
    sequences = corpus_pipeline.run(spark, odd_dir)
    assert sequences.agg(F.sum("n_tokens")).first()[0] > 1000
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(tables)) - before} == {"repeated-passages", "pieces", "pieces-starts"}
    spark.read.parquet(f"{odd_dir}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_a_worker_reads_a_piece_model_once():
    assert pieces._loaded(MODEL) is pieces._loaded(MODEL)


def test_workers_forget_the_words_of_ended_tasks(docs):
    pieces.encode_texts(docs, "text", MODEL).count()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": pa.array([len(pieces._loaded(MODEL).known)], pa.int64())})

    assert {row.words for row in docs.select("doc_id").repartition(8).mapInArrow(remembered, "words long").collect()} == {0}
