"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assura.llm import (decontaminate, exact_dedup, language_id, mixing, near_dedup, range_coder, repeats, sharding, staging, suffixes,
                        token_files, toxicity, web_archive)
from assura.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _row int"


def words(rng: random.Random, n: int, letters: str = "abcde") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: exact and near copies, a shared passage, nulls, empty texts, repeated rows and ids."""
    rng = random.Random(3)
    long = words(rng, 300)
    near = [" ".join([*long.split()[:k], "changed", *long.split()[k + 1:]]) for k in range(20, 280, 20)]
    passage = words(rng, 120)
    rows = [long, long, *near, *(f"{words(rng, 30)} {passage} {words(rng, 30)}" for _ in range(6)), None, None, "", " \n ", "É", "one two",
            "ONE  two", "x" * 900, *(words(rng, rng.randint(1, 60)) for _ in range(40))]
    return [*enumerate(rows), (3, rows[3]), (3, "another text with a known id"), (None, long), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if n % 3 else None, ("web", "books", None)[n % 3], len(t or ""), "clash", n) for n, (i, t) in enumerate(texts)]
    path = work_dir(spark, "t-docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_equal_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = []
    for _, text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(low))
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None) for g in group}
    want = Counter((i, len(s), lowest[g] if s else i) for (i, _), s, g in zip(texts, sets, group))
    found = near_dedup.group_near_copies(docs, words=3, percent=85).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_common_sizes_equal_set_intersections():
    rng = np.random.default_rng(1)
    left, right = ([np.unique(rng.integers(0, 60, 30).astype(np.uint64)) for _ in range(7)] for _ in range(2))
    assert near_dedup.common_sizes(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]


def test_exact_copies_and_second_batch(spark, docs, texts):
    path = work_dir(spark, "t-index")
    index = exact_dedup.DigestIndex(spark, os.path.basename(path).replace("-", "_"), path, buckets=4)
    first = exact_dedup.deduplicate(docs, index, "one").collect()
    by_text: dict[str, list] = {}
    for i, text in texts:
        by_text.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(i)
    want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), d) for d, ids in by_text.items() for i in ids)
    assert Counter((r.id, r.keep_id, r.group_size, r.digest) for r in first) == want
    assert Counter(r.digest for r in first if r.kept) == Counter(list(by_text))
    assert sorted(map(str, exact_dedup.deduplicate(docs, index, "one").collect())) == sorted(map(str, first))
    later = spark.createDataFrame([(900, texts[0][1]), (901, "new"), (902, "new")], "doc_id long, text string")
    assert {(r.id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index, "two").collect()} == {
        (900, 1, False), (901, 902, False), (902, 902, True)}


def test_benchmark_passages_equal_brute_force(spark, docs, texts):
    passage = next(t for _, t in texts if t and len(t.split()) == 180).split()[30:150]
    items = [(1, " ".join(passage[:14])), (2, " ".join(passage[5:30]).upper()), (2, None), (3, "one-TWO"), (4, "é"), (5, " ".join(passage[2:9])), (None, "changed"), (6, "")]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    split = lambda text: re.findall(pattern, (text or "").translate(low))
    want = Counter()
    for i, text in texts:
        w, hit, found = split(text), set(), set()
        for item, item_text in items:
            v = split(item_text)
            for k in range(max(1, len(v) - 9) if v else 0):
                window = v[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found |= {str(item)} if item else set()
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == want


@pytest.mark.parametrize("most", [4000, 1])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", most)
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k:k + 100] for _, b in raw for k in range(len(b) - 99))
    want = Counter()
    for i, b in raw:
        gone = {p for k in range(len(b) - 99) if seen[b[k:k + 100]] > 1 for p in range(k, k + 100)}
        want[i, len(b), len(gone), sum(p - 1 not in gone for p in gone), bytes(c for p, c in enumerate(b) if p not in gone)] += 1
    found = repeats.remove_repeats(docs, length=100).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want


def test_repeats_shuffle_texts_once(spark, docs, capsys):
    """The last step shuffles the texts and the spans, each once, though equal rows are dropped and ids may be null."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats.remove_repeats(docs, length=100).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_one_large_batch_is_sorted_in_small_groups(monkeypatch):
    """Many surroundings (made up) in one batch, and one anchor that has more than a group should hold."""
    rng, sizes = np.random.default_rng(4), []
    monkeypatch.setattr(repeats, "repeated_spans", lambda group, length: sizes.append((group["bytes"].nbytes, set(group["anchor"].to_pylist()))))
    anchors = np.sort(np.concatenate([rng.integers(0, 3000, 20_000), np.full(3000, 1500)]))
    batch = pa.RecordBatch.from_pydict({"anchor": anchors, "bytes": [b"x" * 600] * len(anchors)})
    list(repeats.sort_groups(400)([batch]))
    assert len(sizes) > 5 and max(size for size, _ in sizes) < 3 * repeats.GROUP_BYTES
    assert sum(len(names) for _, names in sizes) == len(set(anchors.tolist()))


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(1, 4, rng.integers(1, 50))
        assert suffixes.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_mix_meets_targets(spark, docs):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count() and all(0 <= r.n <= 2 for r in plan)
    assert Counter(map(str, mixing.plan_mix(docs).collect())) == Counter(map(str, plan))
    for target in {r.target for r in plan}:
        own = [r for r in plan if r.target == target]
        assert abs(sum(r.n * r.size for r in own) - target * len({r.source_size for r in own})) <= 300 * len({r.source_size for r in own})
    assert mixing.mix(docs).count() == sum(r.n for r in plan)
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, mixing.cyclic_weights(sizes.select("source")), 1.5, 2.0).collect()}
    assert targets["a"] == 20 and targets["b"] == pytest.approx(2995 / 3) and sum(targets.values()) == pytest.approx(3015)


def test_shards_hold_every_row_once(spark, docs, texts):
    found = sharding.write_shards(docs, work_dir(spark, "t-shards"), shards=7, bucket_bytes=2000)
    rows = found.select("document.doc_id", "document.text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {"shard", "shard_"} <= set(sharding.flat_shards(found).columns)


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(2)
    for n, vocabulary in ((0, 10), (1, 50257), (700, 300), (3000, 70000), (200_000, 2), (range_coder.BLOCK + 9, 50257)):
        ids = np.resize(rng.integers(0, vocabulary, max(1, n // 2)), n)
        blocks = range_coder.encode(ids, vocabulary)
        assert range_coder.decode(blocks, vocabulary).tolist() == ids.tolist()
    blocks[0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(blocks, vocabulary)


def test_words_encode_as_in_their_text():
    """Made-up texts of many kinds of white space and signs."""
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(8)
    signs = ["a", "b'", "'s", " ", " ", "  ", "\n", "\t", "\u3000", "\xa0", "\x85", "\x1c", "9", "!", "é", "\r\n", "\0", "<|endoftext|>"]
    made = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)]
    ids, counts = token_files.Encoder(definition, 0)(pa.array(made))
    want = [[*coded.ids, 0] for coded in Tokenizer.from_str(definition).encode_batch(made, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


@pytest.mark.parametrize("takes_space", [False, True])
def test_new_words_are_encoded_many_to_a_text(takes_space):
    """Made-up words; a special token that takes the space in front of it has no word start to be found."""
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    definition["added_tokens"][0]["lstrip"] = takes_space
    encoder, given = token_files.Encoder(json.dumps(definition), 0), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Counting()
    made = " ".join(["first", *[f"word{n}s" for n in range(1000)], "<|endoftext|>", "last"])
    ids, _ = encoder(pa.array([made]))
    assert list(ids) == [*Tokenizer.from_str(json.dumps(definition)).encode(made, add_special_tokens=False).ids, 0]
    assert takes_space or sum(given) < 10


def test_repeated_words_stay_known(monkeypatch):
    """Made-up words: when too many are known, those that came again are not encoded again."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 300)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, encoder, learnt = Tokenizer.from_str(definition), token_files.Encoder(definition, 0), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words, *more: (learnt.extend(words), learn(words, *more))[1])
    common = [f"often{n}" for n in range(50)]
    for call in range(12):
        made = " ".join(["first", *common, *[f"once{call}x{n}" for n in range(100)]])
        ids, counts = encoder(pa.array([made, ""]))
        assert list(ids) == [*plain.encode(made, add_special_tokens=False).ids, 0, 0] and counts.tolist() == [len(ids) - 1, 1]
        assert len(encoder.known) < 600
    assert learnt.count(" often7") == 1
    for call in range(6):  # more words come again than may stay known
        made = " ".join(f"word{n}" for n in range(400))
        assert list(encoder(pa.array([made]))[0]) == [*plain.encode(made, add_special_tokens=False).ids, 0]


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), work_dir(spark, "t-tokens")
    plain = Tokenizer.from_file(file)
    token_files.write_tokens(docs, path, file)
    rows = sorted(token_files.read_index(spark, path).collect(), key=lambda r: r.start)
    want = Counter()
    for i, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()[:-1]
    assert [r.id for r in rows if r.id is not None] == sorted(i for i, _ in texts if i is not None)


def test_languages_are_told_apart(spark, empty):
    """Two made-up languages with letters of their own, and some in common."""
    rng = random.Random(5)
    rows = [(words(rng, 40, letters), lang) for letters, lang in (("aeinrst", "xa"), ("aouklmp", "xb")) for _ in range(60)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train(spark.createDataFrame(rows[:50] + rows[70:], "text string, lang string"), file)
    tests = spark.createDataFrame([*rows[50:70], (None, "und"), ("12 .", "und"), ("", "und"), ("rest" * 400, "xa")], "text string, want string")
    found = tests.select("want", model.column(F.col("text")).alias("p")).collect()
    assert all(r.want == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    assert language_id.train(empty, file).languages == []


def test_word_scores_sum_all_segmentations():
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = SentencePieceProcessor(model_file=file)
    known = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    pieces = language_id.letter_pieces(file)
    even = np.full((len(pieces) + 2, 1), 0.001)
    even[language_id.NONE] = 0
    tests = ["representatives", "international", "rest", "internationalrepresentatives" * 4]
    for word, score in zip(tests, language_id.word_scores(tests, pieces, even)[:, 0]):
        marked, sums = language_id.START + word, [1.0]
        for end in range(1, len(marked) + 1):
            sums.append(sum(0.001 * sums[k] for k in range(end) if end - k == 1 or marked[k:end] in known))
        assert score == pytest.approx(np.log(sums[-1]))
    # The expected number of pieces is how fast the log probability grows with that of all pieces, also for a word of 2,240 letters.
    for word in (tests[0], tests[3] * 20):
        more, less = (language_id.word_scores([word], pieces, even * np.exp(step))[0, 0] for step in (1e-4, -1e-4))
        assert language_id.expected_pieces([word], np.ones(1), pieces, even[:, 0]).sum() == pytest.approx((more - less) / 2e-4, rel=1e-6)


def test_toxic_texts_score_higher(spark, empty):
    """Made-up texts; "badword" and "worseword" stand for abuse, and a third of the toxic texts has no label."""
    rng = random.Random(6)
    make = lambda toxic: words(rng, 40) + (f" {rng.choice(['badword', 'worseword'])}" if toxic else "")
    rows = [(make(n % 5 == 0), None if n % 3 == 0 else int(n % 5 == 0)) for n in range(900)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([(make(n % 2 == 0), n % 2 == 0) for n in range(60)] + [(None, False), ("", False)], "text string, toxic boolean")
    assert all((r.s >= 0.5) == r.toxic for r in tests.select("toxic", model.column(F.col("text")).alias("s")).collect())
    assert toxicity.train(empty.withColumn("toxic", F.lit(1))).bias < 0


def test_archive_records_name_their_response(spark):
    """A made-up response record with script, entities and chunked transfer."""
    page = "<html><head><title>t</title></head><body><script>no()</script><p>A &amp; b</p><p>é</p></body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n%x\r\n%s\r\n0\r\n\r\n" % (len(page), page)
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:X\r\n"
              b"Content-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    rows = [(record,), (None,), (b"",), (record.replace(b"response", b"request "),)]
    found = {r.record_type: r for r in web_archive.derive_records(spark.createDataFrame(rows, "record binary")).collect()}
    assert set(found) == {"metadata", "conversion"}
    assert all(r.refers_to == "<urn:uuid:1>" and r.source_digest == "sha1:X" and b"WARC-Refers-To: <urn:uuid:1>" in r.record for r in found.values())
    assert found["conversion"].content == "A & b\né" and "http-transfer-encoding: chunked" in found["metadata"].content


def test_drawn_texts_keep_their_number_with_many_copies(spark):
    """Made-up rows: two texts fill most of the table."""
    rows = spark.createDataFrame([("one", "a")] * 2000 + [("two", "a")] * 1000 + [(f"text {n}", "b") for n in range(3000)], "text string, lang string")
    rows = rows.withColumn("text_hash", staging.fingerprint(F.col("text")))
    found = Counter((r.lang, r.text) for r in staging.drawn_texts(rows, F.when(F.col("lang") == "a", 0.01).otherwise(0.1), by=("lang",)).collect())
    assert found["a", "one"] in (20, 21) and found["a", "two"] in (10, 11)
    assert 240 < sum(n for (lang, _), n in found.items() if lang == "b") < 360
    assert Counter(r.text for r in staging.drawn_texts(rows, F.lit(1.0)).collect()) == Counter(r.text for r in rows.collect())


def test_drawn_share_may_be_very_small(spark):
    rows = spark.range(200_000).select(F.lit("text").alias("text"), F.xxhash64("id").alias("text_hash"))
    assert staging.drawn_texts(rows, F.lit(1e-9)).count() == 0


def test_each_bucket_is_shuffled_by_a_task_of_its_own(spark):
    """Made-up texts for about a hundred buckets; every bucket is written as a file."""
    rows = corpus_pipeline.staged(spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), 92).alias("text")), "t-buckets")
    buckets = sharding.permuted_buckets(rows, buckets=100, seed=3)
    per_file = buckets.groupBy(F.input_file_name().alias("file")).agg(F.count_distinct("bucket").alias("n")).collect()
    assert len(per_file) == 100 and {r.n for r in per_file} == {1}


def test_models_learn_from_few_texts_with_many_copies(spark):
    """Made-up texts; "badword" stands for abuse."""
    toxic = spark.createDataFrame([("a badword b", 1)] * 400 + [(f"a b {n}", 0) for n in range(400)], "text string, toxic int")
    model = toxicity.train(toxic, most_positive=4, most_unlabelled=100)
    assert model.score(pa.array(["badword"]))[0].as_py() > model.score(pa.array(["b"]))[0].as_py()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spoken = spark.createDataFrame([("rest stein", "xa")] * 400 + [("luko malop", "xb")] * 400, "text string, lang string")
    found = language_id.train(spoken, file, most_documents=4).predict(pa.array(["rest stein", "luko malop"]))
    assert [(f["lang"], f["score"] > 0.9) for f in found.to_pylist()] == [("xa", True), ("xb", True)]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>t</title><body><p>Text</p></body></html>", "Text"),
    ("<head><meta charset=utf-8><style>p {}</style><title>t</title><p>One<p>Two", "One\nTwo"),
    ("<head><title>t</title>Text", "Text"),
    ("<head><script>write('<p></head>')</script><title>t</title></head>Text", "Text"),
    ("<head><script src='a'/><title>t</title></head>Text<script>no()</script>", "Text"),
    ("<head><title>t</head><body>Text", "Text"),
])
def test_page_text_starts_where_the_head_ends(page, text):
    """Made-up pages, some without the tags that HTML allows to leave out."""
    assert web_archive.page_text(page.encode(), {}) == text


@pytest.mark.parametrize("part", ["<a ", "<p ", "<!", "<head ", "<head><title>", "<head><script>", "<head><!-- "])
def test_broken_pages_take_linear_time(part):
    """A made-up page of a million characters whose tags never end; in quadratic time it would take over a minute."""
    start = time.process_time()
    web_archive.page_text((part * (1_000_000 // len(part))).encode(), {})
    assert time.process_time() - start < 10


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, docs, empty):
    folder = work_dir(spark, "t-pipeline")
    spark.createDataFrame([(1, "one two")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for rows in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            before, rows = rows, corpus_pipeline.staged(stage(spark, rows, folder), "t-stage")
            assert rows.columns[:len(before.columns)] == before.columns, name
            assert name in ("source mix", "shards") or rows.count() <= before.count()
    assert rows.count() == 0


def test_operators_take_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    path = work_dir(spark, "t-none")
    index = exact_dedup.DigestIndex(spark, os.path.basename(path).replace("-", "_"), path, buckets=2)
    token_files.write_tokens(empty, f"{path}-tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for found in (near_dedup.group_near_copies(empty), decontaminate.find_passages(empty, items), repeats.remove_repeats(empty), mixing.plan_mix(empty),
                  exact_dedup.deduplicate(empty, index, "none"), token_files.read_index(spark, f"{path}-tokens")):
        assert found.count() == 0
