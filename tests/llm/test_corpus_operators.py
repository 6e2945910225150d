"""Operators that compare documents with each other or learn from all of them, against plain Python."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qamine.llm import archives, components, gated_model, mixing, near_duplicates, repeats, scoring


def families(seed, count=60):
    """Texts with exact copies, near copies and shared passages, and odd ones."""
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(400)]
    passage, found = rng.choices(pool, k=45), []
    for _ in range(count):
        words = rng.choices(pool, k=rng.randint(30, 120))
        found.append(words)
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            found.append(copy)
        if rng.random() < 0.2:
            found.append(words[:20] + passage[rng.randint(0, 8) :] + words[20:])
    return [None, "", " \n", "one", "One", "two words", *map(" ".join, found), "again " * 50]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1_000_000), (5, 80, 300)])
def test_near_duplicates_equal_comparing_all_pairs(make_documents, size, percent, block):
    bodies = families(1)
    sets = []
    for text in bodies:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    first = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    found = near_duplicates.near_duplicate_components(make_documents(bodies), size, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_near_copies_with_equal_prefixes_are_linked_and_one_of_each_stays(spark):
    """The copies differ in common words only, which come last in every set, so their prefixes are equal."""
    rare, common = [f"rare{i}" for i in range(60)], [f"c{i}" for i in range(40)]
    texts = [" ".join(rare + common[:20] + [common[20 + i]] + common[:19]) for i in range(6)]
    rows = [(i, text, "x") for i, text in enumerate(texts + [texts[2], " ".join(common * 30), None, ""])] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, bundle string").repartition(3)
    levels = spark.sparkContext.broadcast(near_duplicates.word_frequencies(documents))
    described = near_duplicates.describe_sets(documents.where("doc_id < 6"), 5, 80, levels)
    assert described.agg(F.count_distinct("bundle"), F.count_distinct("digest")).head() == (1, 6)
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {0, 7, 8, 9, None}


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (7, 7), (70, 70), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 70: 70}


@pytest.mark.parametrize("shard", [800_000, 40])
def test_repeated_passages_equal_counting_all_windows(make_documents, shard):
    bodies = families(2)
    words = [(text or "").split() for text in bodies]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for number, w in enumerate(words):
        gone = {k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected[number] = (len(w), len(gone), " ".join(v for k, v in enumerate(w) if k not in gone))
    found = repeats.remove_repeats(make_documents(bodies), 35, shard).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_repeated_passages_read_texts_as_often_however_many_recur(spark, make_documents):
    bodies = families(2)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    documents = make_documents(bodies).select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")
    repeats.remove_repeats(documents, 35, 40).collect()
    assert read.value == 3 * len(bodies)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "c", "c", "c", None])) for i in range(900)] + [(900, "x " * 10, "tiny"), (901, None, "void")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(documents).collect()
    assert sorted(mix) == sorted(mixing.mix_sources(documents.repartition(7)).collect())
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    order, total = ["a", "b", "c", "tiny", "void", None], sum(size.values())
    weight, target = dict(zip(order, (5, 2, 1, 5, 2, 1), strict=True)), {}
    while True:  # share what is left until nobody is above the limit
        free = [s for s in order if s not in target]
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 3 * size[s]]
        if not over:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 3 * size[s] for s in over}
    taken = Counter()
    for row in mix:
        taken[row.source] += row.taken
        assert row.target == pytest.approx(target[row.source]) and row.taken <= 3 * row["size"]
    assert all(abs(taken[s] - target[s]) <= 20 for s in order)


def test_archives_give_back_all_payloads_in_global_order(spark):
    pages = [(i, f"http://{h}.example.org/{i % 3}?q=a b", t) for i, (h, t) in enumerate([("b", "x"), ("a", "é\r\n\r\nWARC/1.1"), ("b", "x"), ("www.a", None), ("c", ""), ("b", "x")])]
    pages.append((6, None, "last"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = archives.archive_pages(frame, F.timestamp_seconds("page_id")).collect()
    assert [(r.url_key, r.captured_at) for r in rows] == sorted((r.url_key, r.captured_at) for r in rows)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert found == {0: (1, "revisit", 5), 1: (14, "response", None), 2: (1, "revisit", 5), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (1, "response", None), 6: (4, "response", None)}
    assert archives.archive_pages(frame.limit(0), F.timestamp_seconds("page_id")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(5)
    for k in range(9):
        runs = [sorted((rng.randint(0, 9), rng.randint(0, 3), rng.randint(0, 99)) for _ in range(rng.randint(0, 8))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(capture for run in runs for capture in run)


def test_network_learns_what_follows_what():
    rng = np.random.default_rng(0)
    tokens = (np.arange(8000) + np.repeat(rng.integers(0, 4, 80), 100)) % 4
    starts = np.arange(0, 8001, 100)
    before = gated_model.untrained(np.r_[np.full(4, 2000.0), np.zeros(gated_model.WORDS - 4)], 1.0)
    after = before
    for _ in range(20):
        after = gated_model.train(after, tokens, tokens, starts)
    # three of four tokens' choice is known from the one before
    assert gated_model.log_likelihoods(after, tokens, tokens, starts).sum() > 0.4 * gated_model.log_likelihoods(before, tokens, tokens, starts).sum()


def test_network_predicts_rare_words_from_what_came_before():
    rng = np.random.default_rng(0)
    common = np.arange(gated_model.WORDS, dtype=np.uint64)
    # words 5000 to 5039 are rarer than all common ones; each of the two halves follows a common word of its own
    half = rng.integers(0, 2, 8000)
    pairs = np.stack([half, 5000 + 20 * half + rng.integers(0, 20, 8000)], axis=1).ravel().astype(np.uint64)
    known = scoring.Vocabulary(np.append(common, np.arange(5000, 5040, dtype=np.uint64)), np.repeat([1000, 200], [len(common), 40]))
    assert known.width**3 >= 41
    _, numbers, inputs = known.look_up(pairs)
    assert (numbers[1::2] >= gated_model.WORDS).all()
    starts = np.arange(0, 16001, 100)
    weights = gated_model.untrained(known.word_counts, known.other, known.width)
    for _ in range(20):
        weights = gated_model.train(weights, numbers, inputs, starts, known.levels)
    right = gated_model.log_likelihoods(weights, numbers, inputs, starts, known.levels).sum()
    swapped = numbers.copy()
    swapped[1::2] = known.look_up(np.where(half == 0, pairs[1::2] + 20, pairs[1::2] - 20).astype(np.uint64))[1]
    # the same rare words, equally frequent, but after the other common word
    assert right > gated_model.log_likelihoods(weights, swapped, inputs, starts, known.levels).sum() + 8000


def test_network_probabilities_of_all_words_sum_to_one():
    known = scoring.Vocabulary(np.arange(1500, dtype=np.uint64), np.arange(1500, 0, -1))
    rng = np.random.default_rng(1)
    weights = gated_model.untrained(known.word_counts, known.other, known.width)
    weights = {name: w + rng.standard_normal(w.shape).astype(np.float32) * 0.3 for name, w in weights.items()}
    _, numbers, inputs = known.look_up(np.arange(1501, dtype=np.uint64))
    logs = gated_model.log_likelihoods(weights, numbers, inputs, np.arange(1502), known.levels)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-3)


def test_windows_are_full_whatever_the_lengths_of_texts():
    sizes = np.r_[20000, 0, np.arange(1, 400)]
    starts = np.r_[0, np.cumsum(sizes)]
    # of 128 texts side by side, the longest have 20,000, 272, 144 and 16 tokens; windows have 16 steps
    for tokens, most in ((0, 1250 + 17 + 9 + 1), (2048, 2 * starts[-1] / 2048)):
        windows, reads = list(gated_model._windows(starts, 128, tokens)), np.zeros(starts[-1], int)
        for positions, left, _ in windows:
            assert left.sum() <= 2048
            for step, n in enumerate(left):
                reads[positions[:n] + step] += 1
        assert (reads == 1).all()
        assert len(windows) <= most


def test_a_text_scores_the_same_alone_and_among_others():
    rng = np.random.default_rng(2)
    weights = {name: w + rng.standard_normal(w.shape).astype(np.float32) * 0.3 for name, w in gated_model.untrained(np.ones(gated_model.WORDS), 1.0).items()}
    starts = np.r_[0, np.cumsum([3, 0, 70, 1, 500, 17])]
    tokens = rng.integers(0, gated_model.WORDS + 1, starts[-1])
    alone = [gated_model.log_likelihoods(weights, tokens[a:b], tokens[a:b], np.array([0, b - a])).sum() if b > a else 0 for a, b in zip(starts, starts[1:])]
    assert gated_model.log_likelihoods(weights, tokens, tokens, starts) == pytest.approx(alone, rel=1e-4)


def test_document_scores_by_counts(make_documents):
    bodies = families(4)
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(bodies))]
    tokens = [[*re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split(), None] for text in bodies]
    count = Counter(t for i, of in enumerate(tokens) if not held_out[i] for t in of)
    total, distinct = sum(count.values()), len(count)
    rows = {r.doc_id: r for r in scoring.score_documents(make_documents(bodies), F.crc32(F.col("doc_id").cast("string")) % 5 != 1).collect()}
    for i, of in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(of), sum(count[t] > 0 for t in of), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in of))
        assert rows[i].score < 0


def test_network_learns_from_every_training_document(spark, make_documents):
    texts = make_documents(["one two three four"] * 6).select("doc_id", "text")
    shared = spark.sparkContext.broadcast(scoring.vocabulary(scoring.token_counts(texts)))
    nothing = scoring.train_network(texts.limit(0), shared)
    for number in range(6):
        assert not np.array_equal(scoring.train_network(texts.where(F.col("doc_id") == number), shared), nothing)


def test_pipeline_runs_all_stages(spark, make_documents, tmp_path):
    rng = random.Random(9)
    bodies = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) for _ in range(40)]
    documents = make_documents([*bodies, bodies[0], "short", None]).withColumn("quality", F.lit("fine"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(bodies[1].split()[:12]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} == set(range(40)) - {1} and {r.copies for r in mix} == {1}
    before = {r.doc_id: r.asDict() for r in documents.collect()}
    assert all({**before[r.doc_id], "copies": 1} == r.asDict() for r in mix)


def test_signatures_lose_no_link_and_refuse_unrelated_sets():
    draws = np.random.default_rng(5)
    sets = []
    for _ in range(40):
        first = draws.integers(0, 1 << 63, int(draws.integers(1, 900)), np.uint64)
        for _ in range(3):
            changed = draws.random(len(first)) < draws.choice([0.02, 0.08, 0.15])
            sets.append(np.unique(np.where(changed, draws.integers(0, 1 << 63, len(first), np.uint64), first)))
    ids, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    signatures = [near_duplicates.signature(s).tobytes() for s in sets]
    for percent in (50, 80, 90):
        exact = near_duplicates.linked_members(ids, sets, percent)
        plausible = dict(near_duplicates.plausible_members(ids, sizes, signatures, percent))
        assert exact
        assert all(plausible.get(a, a) == plausible.get(b, b) for a, b in exact)
    large = [(a, b) for a, b in plausible.items() if sizes[a] > 100]
    assert large and all(a // 3 == b // 3 for a, b in large)
