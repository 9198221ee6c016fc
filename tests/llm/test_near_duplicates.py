"""Near-duplicate groups and components against plain set arithmetic."""

import random

from equitab.llm.components import components
from equitab.llm.jaccard import POSTING, _open_pairs, _packed_texts, compared_pairs, near_duplicates
from tests.llm.rows import WORD, table, texts


def groups(keys, links):
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {k: shingles(t) for k, t in rows.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = groups(sets, links)
    return {k: (len(sets[k]), label[k]) for k in sets}


def test_copies_at_the_edge_of_similarity(spark):
    """Copies with up to six edits, some of them common to several copies, some copies shortened."""
    draw = random.Random(3)
    rows = {}
    for base in range(3):
        words = [f"w{base}x{i}" for i in range(120)]
        for i in range(150):
            copy = list(words)
            for _ in range(draw.randrange(7)):
                at = draw.randrange(0, 120, 6)
                copy[at] = f"edit{at}" if draw.random() < 0.7 else f"own{i}"
            rows[base + 3 * i] = " ".join(copy[draw.choice((0, 0, 3, 9)):120 - draw.choice((0, 0, 0, 5, 12))])
    expected = expected_groups(rows)
    assert len({label for _, label in expected.values()}) > 6
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, rows)).collect()} == expected


def test_texts_far_from_a_hub_do_not_meet_its_copies(spark):
    """What texts 1 to 3 and text 9 share with their hub 0 rules out that they are similar; text 10 has no hub."""
    words = [f"w{i}" for i in range(104)]
    rows = {0: " ".join(words), 9: " ".join(words[:60] + [f"x{i}" for i in range(44)])} | {i: " ".join(words[:-1] + [f"y{i}"]) for i in (1, 2, 3)}
    pairs = spark.createDataFrame([(0, i, True) for i in (1, 2, 3, 9)], "a long, b long, central boolean")
    compared = compared_pairs(pairs, _packed_texts(table(spark, rows).select("doc_id", "text")))
    measured = compared.selectExpr("a as hub", "b as doc_id", "common", "linked", "beyond is not null as near").cache()
    assert {r.doc_id: (r.common, r.linked, r.near) for r in measured.collect()} == {i: (99, True, True) for i in (1, 2, 3)} | {9: (56, False, False)}
    postings = spark.createDataFrame([(token, 100, i, 1, 8, i) for token in range(60) for i in (1, 2, 3, 9, 10)], POSTING)
    grouped = spark.createDataFrame([(i, 0) for i in (1, 2, 3)], "doc_id long, group long")
    found = _open_pairs(postings, grouped, measured, 80).collect()
    assert {(r.a, r.b) for r in found} == {(1, 10), (2, 10), (3, 10), (9, 10)}


def test_groupedmatch_all_pairs(spark):
    rows = texts(6, 90)
    base = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    rows |= {100 + i: " ".join(base[:20 + i % 6]) for i in range(30)}  # a chain of sizes
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, rows)).collect()} == expected_groups(rows)
    assert near_duplicates(table(spark, rows).where("doc_id < 0")).count() == 0


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(200, 240)] + [(7, i) for i in range(8, 60)] + [(60 + draw.randrange(99), 60 + draw.randrange(99)) for _ in range(60)]
    expected = groups({x for link in links for x in link}, links)
    found = components(spark.createDataFrame(links + links[:5] + [(None, 3)], "x long, y long")).collect()
    got = {r.node: r.component for r in found}
    assert len(found) == len(got) and all(expected[k] == v for k, v in got.items())
    assert set(got) == {x for a, b in links if a != b for x in (a, b)}
