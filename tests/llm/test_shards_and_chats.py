"""Shard balance and the round trip of chat texts."""

import zlib
from collections import defaultdict

from equitab.llm.reply_trees import best_paths, escape, format_conversations, format_paths, read_turns, unescape
from equitab.llm.shards import assign_shards
from tests.llm.rows import table, texts


def test_shards_are_even_and_gapless(spark):
    rows = texts(11, 600)
    got = assign_shards(table(spark, rows), 8).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {
        k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows.items()}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert assign_shards(table(spark, rows).where("doc_id < 0")).count() == 0


# Made-up texts that hold control strings or already escaped ones.
CONTROL = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", "<\\s> <\\\\|im_end|> <<SYS>> [\\/INST]", "<", "a\nb\n", ""]


def test_control_strings_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in CONTROL], "t string")
    rows = df.select("t", escape(df.t).alias("e"), unescape(escape(df.t)).alias("back")).collect()
    assert all(r.back == r.t and "<|im_end|>" not in r.e and "[INST]" not in r.e for r in rows)


def test_best_branch_is_formatted(spark):
    messages = spark.createDataFrame([
        (1, 1, None, "user", CONTROL[0], 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", CONTROL[1], 5.0),
        (1, 4, 3, "user", None, 4.0), (1, 5, 99, "user", "lost parent", -1.0), (2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "circle", 0.0)],
        "tree_id long, node_id long, parent_id long, role string, text string, score double")
    paths = best_paths(messages, 2)
    formatted = format_paths(paths, messages)
    turns = {(r.tree_id, r.path): [(t.role, t.text) for t in r.turns] for r in
             formatted.select("tree_id", "path", read_turns(formatted.formatted).alias("turns")).collect()}
    assert turns == {(1, 1): [("user", CONTROL[0]), ("assistant", CONTROL[1]), ("user", "")], (1, 2): [("user", CONTROL[0]), ("assistant", "low")]}


def test_conversations(spark):
    rows = [(i, t, "assistant" if t % 2 else "user", CONTROL[(i + t) % 6] or None) for i in range(5) for t in range(i * 9 + 1)]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string")).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {i: i * 9 + 1 + (i == 0) for i in range(5)}
    assert all(r.loss_chars == sum(len(t or "") for c, _, role, t in rows if c == k and role == "assistant") for k, r in got.items())
