"""Fingerprints and their likeness against plain sets."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from equitab.llm import fingerprints
from equitab.llm.text import bites
from tests.llm.rows import table, texts


def common(*words):
    return np.concatenate([next(bites(pa.array([w]))).word_hashes for w in words])


def signatures(text, anchors):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    chains = set()
    for i, w in enumerate(words):
        behind = [x for x in words[i:] if x not in anchors][:2]
        if w in anchors and len(behind) == 2:
            chains.add((w, *behind))
    return chains or set(words)


def jaccard(a, b):
    found = len(a & b) / len(a | b) if a | b else 1.0
    return found if found >= fingerprints.LEAST_LIKENESS else 0.0


def test_texts_are_compared_with_edited_and_next_ones(spark, monkeypatch):
    rows = texts(4, 80) | {200: "The cat of the house, the dog.", 201: "the THE of"}
    anchors = {"a", "b", "é", "the", "of"}
    found = fingerprints.compare_with_edited(table(spark, rows), common(*anchors)).collect()
    order = sorted(rows, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        text, after = rows[r.doc_id] or "", rows[following[r.doc_id]] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        own = signatures(text, anchors)
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert len(r.fingerprint) == 4 * len(own) and len(r.edited_fingerprint) == 4 * len(signatures(edited, anchors))
        assert abs(r.near_edited - jaccard(own, signatures(edited, anchors))) < 1e-9
        assert abs(r.near_next - jaccard(own, signatures(after, anchors))) < 1e-9
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_texts(table(spark, rows), common(*anchors)).collect()}
    assert alone == {r.doc_id: r.fingerprint for r in found}


def test_few_and_repeated_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert fingerprints.compare_with_edited(spark.createDataFrame([], schema), common("a")).collect() == []
    one = fingerprints.compare_with_edited(spark.createDataFrame([(None, "some words here", None)], schema), common("a")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    same = spark.createDataFrame([(1, "x y z", "en"), (1, "x y z", "en"), (1, None, "en"), (None, "q", None), (2, "", "en")], schema)
    assert len(fingerprints.compare_with_edited(same, common("a")).collect()) == 5


def test_common_words_of_every_language(spark):
    rows = [(1, "the " * 900 + " ".join(f"w{i}" for i in range(3000)), "en"), (2, "der " * 200 + " ".join(f"v{i}" for i in range(3000)), None), (3, "le " * 20, "fr")]
    found = fingerprints.common_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(found) == sorted(common("the", "der"))
