"""Phrase counts and scores against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from equitab.llm import phrases


def rows(seed=5):
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "a", "é", "of", "x1", "$"]
    made = [None, "", " \t", ".", "new", "new york\x0btimes new york times " * 12, "a\x0ca a" * 30, "ß " * 25]
    for _ in range(60):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "!"]) for _ in range(draw.randint(1, 60)))
        made.append(text)
    return [(i, t, (None, "en", "und", "fr")[i % 4], i, "r") for i, t in enumerate([*made, *made[:20]])]


def expected(table, least=10, covered=50):
    counts, totals = {}, Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, *_ in table:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) > len(p) and f[q] >= least and 100 * f[q] >= covered * a and p in (q[:2], q[1:]) for q in f):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
    return found


@pytest.mark.parametrize("ranked", [1 << 20, 12, 0])
def test_phrases_equal_plain_counts(spark, ranked):
    """Also when only a few or none of the words and pairs get a number."""
    table = spark.createDataFrame(rows(), "doc_id long, text string, lang string, n int, key string").repartition(3)
    got = [tuple(r) for r in phrases.find_phrases(table, ranked=ranked).collect()]
    assert len(got) > 20 and len(got) == len(set(got)) and set(got) == expected(rows())


def test_best_phrases_by_score_count_and_letters(spark):
    table = spark.createDataFrame([("en", "b", 5, 9), ("en", "é", 5, 9), ("en", "a", 4, 9), ("en", "z", 1, 10), ("fr", "q", 1, 1)], "lang string, phrase string, a long, score long")
    best = phrases.best_phrases(table, 3).orderBy("lang", "rank").collect()
    assert [(r.lang, r["rank"], r.phrase) for r in best] == [("en", 1, "z"), ("en", 2, "b"), ("en", 3, "é"), ("fr", 1, "q")]


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_scores_beyond_64_bits(spark):
    row = spark.sql("select 9000000000000L a, 9000000000001L l, 9000000000002L r").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 10**6 * 9000000000000**2 // (9000000000001 * 9000000000002)


def test_tiles_count_every_pair(monkeypatch):
    draw = np.random.default_rng(3)
    monkeypatch.setattr(phrases, "WELL_FILLED", 40)
    first, second = (np.minimum(draw.geometric(0.001, 5000), 5000) - 3 for _ in range(2))
    counts = Counter()
    for a, b, n in phrases.count_in_tiles(first, second):
        for x, y, k in zip(a.tolist(), b.tolist(), n.tolist()):
            assert (x, y) not in counts
            counts[x, y] = k
    assert counts == Counter(zip(first.tolist(), second.tolist()))
