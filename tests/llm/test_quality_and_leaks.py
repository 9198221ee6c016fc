"""Quality counts, the language model and benchmark leaks on small texts."""

import math
import random
import re
from collections import Counter

from equitab.llm.decontamination import fewest_edits, find_leaks
from equitab.sources.tables import read_table
from tests.llm.rows import WORD, table, texts


def plain_counts(text):
    words, lines, repeated = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            repeated.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def plain_surprise(texts, doc):
    """Mean bits of a text's words by plain counts over the other texts."""
    chains = {k: ["<s>", *WORD.findall(t)] for k, t in texts.items()}
    others = [c for k, c in chains.items() if k != doc]
    words, pairs = Counter(w for c in others for w in c), Counter(p for c in others for p in zip(c, c[1:]))
    bits = []
    for a, b in zip(chains[doc], chains[doc][1:]):
        single = 0.9 * words[b] / words.total() + 0.1 * 2.0 ** (-4 * (len(b.encode()) + 1))
        bits.append(-math.log2(0.5 * pairs[a, b] / words[a] + 0.5 * single if words[a] else single))
    return sum(bits) / len(bits)


def test_leaks_with_and_without_edits(spark):
    draw = random.Random(4)
    items = {i: " ".join("".join(draw.choice("aeioustrn") for _ in range(draw.randint(2, 8))) for _ in range(30)) for i in range(40)}
    def edited(text):
        letters = list(text)
        for at in draw.sample(range(len(letters)), len(letters) // 20):
            letters[at] = draw.choice(["", "x", letters[at] + "y"])
        return "".join(letters)
    filler = [t for k, t in texts(10).items() if k > 6]
    rows = {i: f"{filler[i]} {t.upper()}.%% {filler[i + 1]}" for i, t in items.items()} | {100 + i: filler[i] + " " + edited(t) for i, t in items.items()}
    rows |= {200 + i: t for i, t in enumerate(filler)} | {300: None, 301: ""}
    benchmark = spark.createDataFrame([*items.items(), (77, None), (78, "too short"), (None, "no key at all here")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert {(i, i) for i in items} <= found and all(doc % 100 == item for doc, item in found if doc < 200)
    assert sum((100 + i, i) in found for i in items) >= 36 and not any(doc >= 200 for doc, _ in found)
    assert find_leaks(table(spark, rows), benchmark.where("item_id < 0")).count() == 0


def test_every_item_within_the_limit_is_found(spark):
    # Made-up items and edits: up to 15 % of the characters changed anywhere, or one in every third word.
    draw = random.Random(5)
    def words(letters, n, least=2):
        return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(least, 8))) for _ in range(n))
    items = {i: words("aeioustrné", draw.randint(4, 60)) for i in range(150)}
    items |= {150 + i: "".join(chr(draw.randint(0x4E00, 0x4FFF)) for _ in range(draw.randint(12, 80))) for i in range(20)}
    def edited(text):
        letters = list(text)
        for at in draw.sample(range(len(letters)), 15 * len(letters) // 100):
            inside = " " not in text[max(0, at - 2):at + 3]  # a word that is lost takes a space with it
            letters[at] = draw.choice(["x", letters[at] + "y", "" if inside else "z"])
        return "".join(letters)
    def each_third(text):
        return " ".join("q" + w[1:] if k % 3 == 1 else w for k, w in enumerate(text.split(" ")))
    rows = {i: words("bcdfghlm", 40) + " " + edited(t) + " " + words("bcdfghlm", 40) for i, t in items.items()}
    rows |= {1000 + i: "。" + t + "。" for i, t in items.items()} | {2000 + i: each_third(t) for i, t in items.items() if i < 150 and len(t) > 60}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert {(doc, doc % 1000) for doc in rows} <= found.keys()
    assert all(found[1000 + i, i].edits == 0 and found[1000 + i, i].item_chars == len(t) for i, t in items.items())
    assert all(r.edits == fewest_edits(items[r.item_id], " ".join(re.findall(r"[^\W_]+", rows[r.doc_id]))) for r in found.values() if r.item_id < 150)


def test_fewest_edits():
    assert [fewest_edits(b"abcd", t) for t in (b"", b"xxabcdxx", b"xabxcd", b"acd", b"zzz")] == [4, 0, 1, 1, 4]
