"""The corpus operators against brute force, on small invented texts with odd rows."""

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelstat.llm import (byte_bpe, exact_dedup, language, line_dedup, mixing, passages, quality, sharding, simhash,
                          toxicity)
from reelstat.llm.components import component_roots
from reelstat.llm.fm_index import FmIndex

SCHEMA = "doc_id long, text string, source string, word string, pos int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared lines and passages, empty, null and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=rng.randint(2, 8))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, passage = [line(6) for _ in range(3)], line(70)
    out = [None, "", "", " \t\n ", "One", "ONE", "a\x1c\x85b  c\r\n\r\nd", "x" * 5000, line(9000)]
    for i in range(60):
        lines = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            lines += [rng.choice(shared).upper() + " ", rng.choice(shared)]
        if i % 4 == 0:
            lines.append(f"{line(3)} {passage} {line(2)}")
        out.append("\n".join(lines))
    near = out[-1].split(" ")
    near[len(near) // 2] = "changed"
    return {i: t for i, t in enumerate(out + [out[20], out[20].upper(), out[8], out[8] + " end", " ".join(near)])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "w", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_lines_stay_in_the_latest_document(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(line_dedup.drop_repeated_lines(docs))
    assert sum(r.n_dropped for r in got.values()) > 0
    for i, t in texts.items():
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
        assert got[i].word == "w"


def test_fingerprints_and_components(docs, texts):
    prints = {}
    for i, t in texts.items():
        w = words((t or "").translate(LOWER))
        shingles = [" ".join(w[j:j + 3]) for j in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = by_id(simhash.near_duplicate_components(docs))
    assert {i: (r.fingerprint % 2 ** 64, r.component_id) for i, r in got.items()} == {i: (prints[i], component[i]) for i in texts}
    assert set(by_id(simhash.drop_near_duplicates(docs))) == set(component.values())


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 80)] + [(200, 200 + i) for i in range(30)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 81)} | {200 + i: 200 for i in range(30)}


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_exact_groups(spark, docs, texts, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").translate(LOWER)].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = by_id(exact_dedup.duplicate_groups(docs, keep))
        for t, ids in groups.items():
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(ids), len(ids), i == best(ids))
                assert bytes(got[i].digest) == hashlib.sha256(t.encode()).digest()


@pytest.mark.parametrize("window, index_words", [(50, passages.INDEX_WORDS), (8, passages.INDEX_WORDS), (8, 300)])
def test_earlier_passages_go(docs, texts, monkeypatch, window, index_words):
    monkeypatch.setattr(passages, "INDEX_WORDS", index_words)  # a small one cuts shards into blocks
    first = {}
    for i in sorted(texts):
        w = words(texts[i])
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s:s + window]), i)
    got = by_id(passages.drop_earlier_passages(docs, window))
    for i, t in texts.items():
        w, gone = words(t), set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < i:
                gone.update(range(s, s + window))
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


def test_index_finds_all_parts_of_long_sequences():
    """Made-up sequences of few different words, so that parts recur at every length."""
    rng, least = np.random.default_rng(5), 6
    sequences = [rng.integers(0, 3, n).astype(np.uint32) for n in (40, 5, 90, 6, 300, 13)]
    owners = np.array([4, 1, 9, 2, 7, 8])
    query, start, end = FmIndex(sequences, owners).earlier_matches(sequences, owners, least)
    for q, sequence in enumerate(sequences):
        earlier = {tuple(s[i:i + least]) for s, o in zip(sequences, owners) if o < owners[q] for i in range(len(s) - least + 1)}
        want = {j for i in range(len(sequence) - least + 1) if tuple(sequence[i:i + least]) in earlier
                for j in range(i, i + least)}
        assert want == {j for i, a, b in zip(query, start, end) if i == q for j in range(a, b)}


def test_tokens_are_joined_for_null_empty_and_sliced_lists():
    tokens = pa.array([b"a", None, b"bc", b"\xff"], pa.binary())
    lists = pa.array([[3], None, [2, 0], [], [0]], pa.list_(pa.int32()))
    assert byte_bpe.join_tokens(lists, tokens).to_pylist() == [b"\xff", b"", b"bca", b"", b"a"]
    assert byte_bpe.join_tokens(lists[1:4], tokens).to_pylist() == [b"", b"bca", b""]
    assert byte_bpe.join_tokens(lists[:0], tokens).to_pylist() == []
    for unknown in (1, 4, -1, None):
        with pytest.raises((ValueError, IndexError)):
            byte_bpe.join_tokens(pa.array([[0, unknown]], pa.list_(pa.int32())), tokens)


def test_ids_leave_in_small_arrays_and_merges_are_bounded(monkeypatch):
    """Made-up texts of many different words, whose ids together would take much memory."""
    with open(byte_bpe.os.path.join(byte_bpe.os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE), "rb") as f:
        merger = byte_bpe.PieceMerger(byte_bpe.read_ranks(f.read()))
    merged, merge = [], merger.merge
    monkeypatch.setattr(merger, "merge", lambda pieces, width: merged.append(len(pieces) * width) or merge(pieces, width))
    texts = [" ".join(f"{chr(97 + i % 26)}q{chr(97 + j % 26)}xz{chr(97 + j // 26)}{'vw' * (i % 7)}" for j in range(100)) for i in range(600)]
    parts = list(merger.encode(pa.array(texts), byte_bpe.regex.compile(byte_bpe.SPLIT_PATTERN)))
    assert [len(part) for part in parts] == [256, 256, 88]
    assert len(merged) > 3 and max(merged) <= byte_bpe.MERGED_AT_ONCE
    for i in (0, 255, 256, 599):
        pieces = byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, texts[i])
        expected = [x for piece in pieces for x in byte_bpe.merge_piece(piece.encode(), merger.ranks)]
        assert parts[i // 256][i % 256].as_py() == expected


def test_tokens_equal_the_reference_encoder_and_decode(spark, docs, texts):
    bpe = byte_bpe.ByteBpe(spark)
    with open(byte_bpe.os.path.join(byte_bpe.os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(docs.select("doc_id", bpe.encode("text").alias("ids")).withColumn("back", bpe.decode("ids")))
    for i, t in texts.items():
        assert got[i].ids == encoder.encode_ordinary(t or "")
        assert bytes(got[i].back) == (t or "").encode()


def test_mix_meets_its_targets(docs, texts):
    got = by_id(mixing.plan_mix(docs))
    assert got == by_id(mixing.plan_mix(docs.repartition(3)))
    size, target, taken = Counter(), {}, Counter()
    for i, r in got.items():
        source = [None, "a", "b", "ü"][i % 4]
        assert r["size"] == len(words(texts[i])) and 0 <= r.copies <= 3
        size[source] += r["size"]
        taken[source] += r["size"] * r.copies
        target[source] = r.target
    total, weights = sum(size.values()), {"a": 1, "b": 2, "ü": 3, None: 1}
    capped = set()
    while True:
        level = (total - sum(3 * size[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and weights[s] * level > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in weights:
        assert target[s] == pytest.approx(3 * size[s] if s in capped else weights[s] * level)
        # Whole copies cannot come nearer than half the longest document.
        longest = max(r["size"] for i, r in got.items() if [None, "a", "b", "ü"][i % 4] == s)
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], longest / 2)
    mixed = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({i: r.copies for i, r in got.items() if r.copies})


def test_tilts_equal_a_dense_solve(spark):
    """Made-up lengths, one source with a document as long as all others together."""
    lengths = {"a": {1: 50, 40: 30, 700: 4}, "b": {5: 10, 9: 1}, "c": {1: 5000, 5000: 1}}
    for part in (0.05, 0.4, 1.0, 1.7, 2.9):
        sizes = {s: sum(k * n for k, n in l.items()) for s, l in lengths.items()}
        found = mixing.balance_sources(
            spark.createDataFrame([(s, k, n) for s, l in lengths.items() for k, n in l.items()], "source_key string, size long, n_docs long"),
            spark.createDataFrame([(s, k, part * k) for s, k in sizes.items()], "source_key string, source_size long, target double"), 3)
        tilts = dict(map(tuple, found.collect()))
        assert tilts.keys() == lengths.keys()
        for source, of_size in lengths.items():
            size, n_docs = (np.array(list(x), float) for x in (of_size.keys(), of_size.values()))
            low, high = -50.0, 50.0
            for _ in range(200):
                tilt = (low + high) / 2
                with np.errstate(over="ignore"):
                    words = (n_docs * size * 3 / (1 + 2 * np.exp(-tilt * size))).sum()
                low, high = (tilt, high) if words < part * sizes[source] else (low, tilt)
            assert tilts[source] == pytest.approx(tilt, rel=1e-3, abs=1e-6)


def test_shards_are_gapless_and_grow_alone(docs):
    tree = sharding.cluster_tree()
    got = by_id(sharding.place_documents(docs, tree, sharding.add_shard(tree, 16)))
    slots = defaultdict(list)
    for r in got.values():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_heavier_shard_takes_more_and_only_draws_rows_in(spark):
    ids = spark.range(20_000).select("id")
    heavy = {"r0": {"k0": {0: 1.0, 1: 1.0}}, "r1": {"k0": {2: 1.0, 3: 3.0}}}
    light = {"r0": {"k0": {0: 1.0, 1: 1.0}}, "r1": {"k0": {2: 1.0, 3: 1.0}}}
    rows = ids.select(*[sharding.tree_shard(F.col("id"), t).alias(n) for n, t in (("a", light), ("b", heavy))]).collect()
    assert Counter(r.b for r in rows)[3] / len(rows) == pytest.approx(0.5, abs=0.02)
    # Rows may enter the subtree that got heavier, but never leave it or move within the other one.
    assert not [r for r in rows if r.a != r.b and r.b in (0, 1)]


def test_quality_statistics_and_held_out_accuracy(spark, docs, texts):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(40))
    rows = [(i, good() if i % 3 else " ".join(w + "%%%" for w in good().split()), int(i % 3 > 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(labelled.filter("doc_id < 450"), labelled)
    judged = by_id(quality.judge_quality(labelled.filter("doc_id >= 450"), model))
    assert sum(r.kept == bool(i % 3) for i, r in judged.items()) >= 145
    for i, r in by_id(quality.judge_quality(docs, model)).items():
        w = words(texts[i])
        runs = [tuple(w[j:j + 5]) for j in range(len(w) - 4)]
        times, repeated = Counter(runs), set()
        for j, run in enumerate(runs):
            if times[run] > 1:
                repeated.update(range(j, j + 5))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_quality_odds_do_not_depend_on_the_sample_size(spark):
    # One text in ten is poor, and no word tells which: the probability is the share of good ones.
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("aeinrst", k=2)) for _ in range(40)), int(i % 10 > 0)) for i in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    for sample in (300, 3000):
        judged = quality.judge_quality(labelled, quality.train_quality(labelled, labelled, sample))
        assert judged.agg(F.median("probability")).first()[0] == pytest.approx(0.9, abs=0.05)


def test_quality_training_scans_documents_in_many_tasks(spark, scratch):
    def read(ids: pa.Array) -> pa.Array:
        open(os.path.join(scratch, str(TaskContext.get().taskAttemptId())), "w").close()
        return pa.array([f"text {i}" for i in ids], pa.string())

    ids = spark.range(0, 80, 1, 4).withColumnRenamed("id", "doc_id")
    quality.train_quality(ids.withColumn("text", F.arrow_udf(read, "string")("doc_id")),
                          ids.withColumn("quality", F.col("doc_id") % 2))
    assert len(os.listdir(scratch)) == 4


def test_character_trigrams_span_three_letters_of_any_script():
    for text in ("abcde", "åäöüé", "漢字仮名交", "𐐀𐐁𐐂𐐃𐐄"):
        grams = quality.ngram_buckets(text, [])[0]
        assert len(grams) == 3 and grams[0] != quality.ngram_buckets(text[:2] + text[3], [])[0][0]
    assert [len(quality.ngram_buckets(text, [])[0]) for text in ("", "漢", "漢字")] == [0, 0, 0]


def test_toxicity_finds_unseen_cases(spark):
    # Made-up insults, so that the test has something to find.
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeinrst", k=6)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(plain, k=30) + (["blarg" + rng.choice(["er", "ing", "s"]), "zonk"] if i % 10 == 0 else [])
        rows.append((i, " ".join(text), int(i % 10 == 0) if i % 2 == 0 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.filter("doc_id < 700"), docs)
    kept = set(by_id(toxicity.drop_toxic(docs.filter("doc_id >= 700"), model)))
    assert kept == {i for i in range(700, 900) if i % 10}


def test_language_evidence_is_weighed_together(spark):
    rng = random.Random(4)
    speech = {"xx": "kala mano puri", "yy": "strong brink flask"}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(speech[s].split(), k=9)), s) for i, s in enumerate(["xx", "yy"] * 60)],
                                 "doc_id long, text string, lang string")
    page = lambda s, body: f"<html lang='{s}'><script>kala kala</script><body><p>{body}</p></body></html>"
    pages = [(i, f"http://h{i % 2}.example.{'xy'[i % 2]}/p", page(["xx", "yy"][i % 2], speech[["xx", "yy"][i % 2]])) for i in range(80)]
    pages += [(100, "http://h1.example.y/q", page("yy", "")), (101, None, None), (102, "", "mano mano")]
    got = {r.page_id: r.lang for r in language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), language.train_language(docs)).collect()}
    assert all(got[i] == ["xx", "yy"][i % 2] for i in range(80))
    assert got[100] == "yy" and got[102] == "xx" and got[101] in speech


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert passages.drop_earlier_passages(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.place_documents(none, sharding.cluster_tree()).count() == 0
    assert toxicity.drop_toxic(none, toxicity.train_toxicity(none, labels)).count() == 0
    assert quality.judge_quality(none, quality.train_quality(none, labels)).count() == 0
    assert none.select(byte_bpe.ByteBpe(spark).encode("text")).count() == 0


def test_null_and_repeated_ids_do_not_break_operators(spark):
    rows = [(None, "a b c", None, None, None), (7, None, "s", None, None), (7, None, "s", None, None), (8, "a b c", "s", "x", 2)]
    odd = spark.createDataFrame(rows, SCHEMA)
    assert line_dedup.drop_repeated_lines(odd).count() == 4
    assert simhash.near_duplicate_components(odd).count() == 4
    assert exact_dedup.duplicate_groups(odd).count() == 4
    assert passages.drop_earlier_passages(odd).count() == 4
    assert mixing.plan_mix(odd).count() == 4
    assert sharding.place_documents(odd, sharding.cluster_tree()).count() == 4
    assert np.isfinite([r[0] for r in odd.select(toxicity.toxicity_score("text", toxicity.ToxicityModel())).collect()]).all()


def test_rows_with_null_and_repeated_ids_are_kept_and_mixed_once_each(spark):
    rng = random.Random(7)
    text = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(4)]
    rows = [(7, text[0]), (7, text[0]), (7, text[1]), (None, text[2]), (None, text[2]), (None, text[3]), (9, text[3])]
    odd = spark.createDataFrame([(i, t, "s", "w", 1) for i, t in rows], SCHEMA)
    kept = simhash.drop_near_duplicates(odd).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(7, text[0]), (7, text[1]), (None, text[2]), (9, text[3])])
    # With one source, the target is one copy of everything.
    assert Counter((r.doc_id, r.text) for r in mixing.mix_sources(odd).collect()) == Counter(rows)
