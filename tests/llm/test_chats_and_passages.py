"""Conversation repair, shared beginnings and repeated passages against brute force on made-up rows."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from quaystar.llm import chat_repair, repeated_passages
from quaystar.llm.chat_repair import ByteStack, repair_conversations, repair_report
from quaystar.llm.prefix_trie import prefix_trie
from quaystar.llm.repeated_passages import drop_repeated_passages, passage_report

MESSAGES = "conv_id long, turn long, role string, text string, place int, fault string, node string"


def made_chats(seed: int, n: int, texts: list, roles: list, longest: int = 7) -> list[tuple]:
    r = random.Random(seed)
    return [(c, None if r.random() < 0.1 else t + (r.random() < 0.2), r.choice(roles), r.choice(texts), 1, "x", None)
            for c in range(n) for t in range(r.randint(0, longest))]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[conv_id].append((turn, role or "", text or ""))
    return found


def repaired_plainly(turns: list[tuple]) -> tuple:
    """Tries all edits and compares them by cost and letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, said: str, inserted: int) -> tuple:
        options = []
        if i == len(turns) and said in ("", "a"):
            options.append((0, "", ()))
        following = "a" if said == "u" else "u"
        full = {"u": "user", "a": "assistant"}[following]

        def add(cost, letter, row, rest):
            options.append((cost + rest[0], letter + rest[1], row + rest[2]))

        if inserted < 3:
            add(5, "I", ((full, ""),), best(i, following, inserted + 1))
        if i < len(turns):
            _, role, text = turns[i]
            add(2, "D", (), best(i + 1, said, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                add(1 + extra, "R", ((full, text),), best(i + 1, following, 0))
                if role[:1] == following or (role[:1] == "s" and said == ""):
                    add(extra, "K", ((role, text),), best(i + 1, role[:1], 0))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))

    cost, audit, rows = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in rows)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_ones(spark, monkeypatch):
    rows = made_chats(1, 300, ["Yes.", "No?", "and then", "", " \t", None, "Ünder!\n", "a. b", "Why"], ["user", "assistant", "system", "tool", None, "user", "assistant"])
    # A long one, whose choices are spilled.
    rows += [(999, i, ["user", "assistant", "user"][i % 3], f"Turn {i}.", 1, None, None) for i in range(3000)]
    monkeypatch.setattr(chat_repair.ByteStack.__init__, "__defaults__", (64,))
    messages = spark.createDataFrame(rows, MESSAGES).repartition(3)
    listed = spark.createDataFrame([(i,) for i in (*range(300), 999)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(messages, listed).collect()}
    turns = in_order(rows)
    assert {i: got[i] for i in range(300)} == {i: repaired_plainly(turns[i]) for i in range(300)}
    assert got[999][5:7] == (1500, "KKKRRR" * 500)
    edits = repair_conversations(messages).filter("conv_id = 999 and edit != 'D'").orderBy("place").collect()
    assert [r.role for r in edits] == ["user", "assistant"] * 1500


def test_byte_stack_gives_all_back():
    stack, values = ByteStack(8), [i % 251 for i in range(100)]
    for v in values[:60]:
        stack.push(v)
    assert [stack.pop() for _ in range(30)] == values[30:60][::-1]
    for v in values[60:]:
        stack.push(v)
    assert [stack.pop() for _ in range(70)] == (values[:30] + values[60:])[::-1]


def plain_trie(turns: dict[int, list[tuple]], ids: list[int]) -> set[tuple]:
    paths = {c: tuple((role, text) for _, role, text in turns.get(c, [])) for c in ids}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    @lru_cache(None)
    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if paths[c] == node).encode()).hexdigest()
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below(node), digest(node)) for node, m in list(members.items())}


@pytest.mark.parametrize("shard_turns", [20, 150, 1_000_000])
def test_shared_beginnings_are_counted_at_every_depth(spark, shard_turns):
    rows = [(c, t, role, text, *rest) for t, (c, _, role, text, *rest) in enumerate(made_chats(2, 200, ["a", "bé", None], ["user", "assistant"], 6))]
    # Many equal ones, and two that are much longer than the others.
    rows += [(c, t, "user", "same", 1, None, None) for c in range(1000, 1040) for t in range(3)]
    rows += [(c, t, "user", f"t{t}" if t != 250 else str(c), 1, None, None) for c in (-5, 7000) for t in range(300)]
    messages = spark.createDataFrame(rows, MESSAGES).repartition(3)
    ids = [*range(205), *range(1000, 1040), -5, 7000]
    got = prefix_trie(messages, spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard_turns).collect()
    expected = plain_trie(in_order(rows), ids)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_long_paths_are_sorted_in_bands(monkeypatch):
    from quaystar.llm import prefix_trie as module

    monkeypatch.setattr(module, "CELLS", 60)
    r = random.Random(3)
    paths = [[r.choice([1, 2]) for _ in range(r.randint(0, 9))] for _ in range(40)]
    flat, lengths = np.array([x for p in paths for x in p]), np.array([len(p) for p in paths])
    order, shared = module.sort_paths(flat, np.cumsum(lengths) - lengths, lengths, np.arange(40))
    assert order.tolist() == sorted(range(40), key=lambda i: (paths[i], i))
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert shared.tolist()[1:] == [common(paths[a], paths[b]) for a, b in zip(order, order[1:])]


def cut_plainly(rows: list[tuple], depth: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - depth + 1):
            window = data[i:i + depth]
            if window in seen:
                gone[i:i + depth] = b"\1" * depth
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("depth, anchor, block", [(12, 5, 64), (12, 5, 1 << 18), (100, 40, 1 << 18)])
def test_strings_that_came_before_are_cut(spark, monkeypatch, depth, anchor, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    monkeypatch.setattr(repeated_passages, "_hashers", {})
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 5)))
    passages = [" ".join(word() for _ in range(depth // 2)) for _ in range(6)]
    texts = [None, "", "x", "a" * (3 * depth), "ab" * depth, passages[0], passages[0] + "!", "!" + passages[0][3:]]
    for _ in range(60):
        parts = [r.choice([word() * 3, passages[r.randrange(6)][r.randrange(9):][:r.randint(depth - 4, 3 * depth)]]) for _ in range(r.randint(1, 5))]
        texts.append(" ".join(parts))
    texts += texts[-9:]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, digit string, start int").repartition(4)
    got = {x.doc_id: tuple(x)[1:] for x in passage_report(drop_repeated_passages(docs, depth, anchor)).collect()}
    assert got == cut_plainly(rows, depth)


def test_repeated_rows_and_missing_ids_keep_one_text(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=400))
    rows = [(3, text), (3, text), (None, text), (None, "tail " + text), (9, "unlike " * 3)]
    cut = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in cut) == [(0, ""), (0, "tail "), (3, text), (3, text), (9, "unlike " * 3)]


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], MESSAGES)
    assert repair_report(nothing).count() == prefix_trie(nothing).count() == 0
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
