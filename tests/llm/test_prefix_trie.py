"""The conversation trie against one built in plain Python."""

import hashlib
import random
import re

from wardline.llm import prefix_trie


def plain_trie(turns, silent=()):
    found = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {conv: [turn[2:] for turn in sorted(rows)] for conv, rows in found.items()} | {conv: [] for conv in silent if conv not in found}
    members = {}
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[child] for child in children.get(node, [])]
        totals[node] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    rows = []
    for node, of in members.items():
        ends = ",".join(str(conv) for conv in sorted(of) if len(convs[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(of), len(node), parent, len(of), len(children.get(node, [])), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns(rng, conversations, longest):
    """Invented chat turns from few phrases, so that many conversations begin alike."""
    turns = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice([None, "user"]) if turn % 2 == 0 else "assistant"
            turns.append((conv, turn, role, rng.choice(["hello there", "yes", "", None, "one two\tthree"])))
    return turns


SCHEMA = "conv_id bigint, turn int, role string, text string"


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_trie_matches_plain_python(spark):
    rng = random.Random(4)
    turns = made_up_turns(rng, 300, 6) + [(700, i, "user", f"line {i}") for i in range(3000)] + [(5, None, "user", "first"), (None, 1, "user", "lost")]
    turns += [(8, 2, "user", "same"), (8, 2, "user", "same")] + [(1000 + i, 0, "user", "common") for i in range(400)]
    silent = [3, 900, 901]
    df = spark.createDataFrame(turns, SCHEMA).repartition(7)
    assert collected(prefix_trie.trie(df, spark.createDataFrame([(c,) for c in silent], "conv_id bigint"))) == plain_trie(turns, silent)


def test_endings_are_joined_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ENDS_AT_ONCE", 3)
    turns = [(i, 0, "user", "hi") for i in range(-5, 30)]
    assert collected(prefix_trie.trie(spark.createDataFrame(turns, SCHEMA))) == plain_trie(turns)


def test_empty_table(spark):
    assert prefix_trie.trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_delivers_in_order_from_memory_and_file():
    rng = random.Random(2)
    sent = [((rng.randrange(50),), (i,)) for i in range(2000)]
    queue = prefix_trie.TotalsQueue(held=30)
    for node, totals in sent:
        queue.send(node, totals)
    got = {node: sorted(queue.receive((node,))) for node in range(50)}
    assert got == {node: sorted(totals for (to,), totals in sent if to == node) for node in range(50)}
