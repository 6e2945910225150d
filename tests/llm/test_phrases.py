"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qamine.llm import phrases


def plain_collocations(rows, least, longest, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    absorbed = set()
    for (lang, words), count in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if count >= f[lang, words[i : i + k]]:
                    absorbed.add((lang, words[i : i + k]))
    found = []
    for (lang, words), a in candidates.items():
        if (lang, words) not in absorbed:
            parts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found.append((lang, " ".join(words), a, left, right, n[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for row in found:
        ranks[row[0]] += 1
        if ranks[row[0]] <= top:
            yield (row[0], ranks[row[0]], *row[1:])


def prose(seed, count):
    """Texts of common words with fixed phrases among them, in several languages, and odd texts."""
    rng = random.Random(seed)
    pool = ["The", "of", "é", "Ünd", "\U0001f600", "-", "\x85", *map(str, range(9))]
    fixed = ["new york city hall", "as soon as possible", "a a a a a a a", "the same, again", "one\ttwo  three"]
    rows = []
    for _ in range(count):
        parts = rng.choices(pool, k=rng.randint(0, 30)) + rng.choices(fixed, k=rng.randint(0, 3))
        rng.shuffle(parts)
        rows.append((rng.choice(["en", "en", "odd\nname", None, "und"]), rng.choice([" ", " ", "\t ", ". "]).join(parts)))
    return rows + [("en", None), ("fr", ""), ("fr", "!?\r\n"), (None, "x " * 3000)] + rows[:30]


@pytest.mark.parametrize(("shards", "slots", "longest"), [(4, 1 << 20, 5), (3, 16, 5), (1, 1 << 12, 3)])
def test_collocations_equal_counting_everything(spark, shards, slots, longest):
    rows = prose(shards, 500)
    documents = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string").repartition(5)
    found = phrases.collocations(documents, 12, longest, 40, shards=shards, slots=slots).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 12, longest, 40))
    assert len(found) > 60


def test_words_that_are_names_of_languages_count_for_their_own_language(spark):
    rows = [("de", "es war")] * 9 + [("es", "de war")] * 7 + [("en us", "one two three four five")] * 5
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1), 5, 5, 40).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 5, 5, 40))


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 - 7, 10**14 + 9, 10**13 + 1, 10**13 + 3), (100, 3 * 10**14, 100, 100), (3, 7, 3, 3)]
    table = spark.createDataFrame(rows, "a long, n long, l long, r long")
    found = table.select(phrases.cohesion(*map(F.col, "anlr"))).collect()
    assert [r[0] for r in found] == [1000 * a * n // (x * y) for a, n, x, y in rows]


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
