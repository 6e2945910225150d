"""Importance resampling against a plain-Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from qamine.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(texts, target, percent, least_words, longest, n_buckets, seed):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % n_buckets

    found = [features(text, longest) for text in texts]
    s = Counter(bucket(f) for _, fs in found for f in fs)
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    all_s, all_t = s.total() + n_buckets, t.total() + n_buckets
    rows = []
    for doc_id, (n_words, fs) in enumerate(found):
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, fs)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(fs), weight, score, n_words >= least_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: place for place, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize(("longest", "n_buckets"), [(2, 10_000), (3, 50), (1, 70_000)])
def test_draw_equals_plain_version(spark, make_documents, longest, n_buckets):
    rng = random.Random(5)
    pool = ["Straße", "the", "THE", "of", "x-ray", "é", "naïve", "12", "snake_case", "\x85", " wide", *map(str, range(60))]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "--- !!", "a", "A b\tC\n\nd,e", "same words " * 500] + texts[:20]
    target = [*texts[:5], None, "the of the of"]
    items = spark.createDataFrame([(text, 1) for text in target], "text string, doc_id int")
    drawn = importance.resample(make_documents(texts), items, 25, 20, longest, n_buckets, 7).collect()
    expected = plain_draw(texts, target, 25, 20, longest, n_buckets, 7)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn} == expected


def test_draw_prefers_texts_like_the_target(spark, make_documents):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"{'ab'[i % 2]}{n}" for n in range(30)], k=40)) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"a{n}" for n in rng.choices(range(30), k=4000)),)], "text string")
    drawn = importance.resample(make_documents(texts), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 100
    assert sum(r.doc_id % 2 == 0 for r in drawn) > 80


def test_empty_tables_and_missing_ids(spark, make_documents):
    items = spark.createDataFrame([], "text string")
    assert importance.resample(make_documents(["x"]).limit(0), items).collect() == []
    rows = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (3, None), (3, None)], "doc_id long, text string")
    found = importance.resample(rows, items, percent=50).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (0, 1), (3, 0), (3, 0)]
