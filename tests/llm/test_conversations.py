"""Turn repair and the prefix tree against plain searches over small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from stakelens.llm.digests import ordered_digests
from stakelens.llm.prefix_trie import PrefixTrie
from stakelens.llm.turn_repair import Repair

WHITE = "\t\n\x0b\x0c\r "
SCHEMA = "conv_id long, turn long, role string, text string, code string, block string, depth string"
ROLE_ORDER = {"s": 1, "u": 2, "a": 3}


def digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)} {len(text)} {role} {text}".encode()).digest()


@pytest.fixture(scope="module")
def talks() -> list[tuple]:
    """Made-up turns with NULLs, blank texts, repeats, wrong roles, gaps and one long conversation."""
    rng = random.Random(11)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No", "Why?", " \n", "", None, "Fine!  ", "ü."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 8)):
            number = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2])
            row = (conv, number, rng.choices(roles, [1, 6, 6, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.6 else f"Turn {rng.randint(0, 30)}.")
            rows += [row] * (2 if rng.random() < 0.1 else 1)
    rows += [(900, i, "user" if i % 2 else "assistant", f"Number {i}" + "." * (i % 3)) for i in range(300)]
    return [*rows, (901, 0, "user", "word " * 100_000), (None, 1, "user", "Nobody says this.")]


@pytest.fixture(scope="module")
def turns(spark, talks):
    """The turns with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*t, "x", None, "y") for t in talks], SCHEMA).repartition(5)


def by_conversation(talks: list[tuple], order) -> dict[int, list[tuple[str, str]]]:
    out: dict[int, list] = {}
    for conv, turn, role, text in talks:
        if conv is not None:
            out.setdefault(conv, []).append((turn is not None, turn or 0, order(role or ""), digest(role or "", text or ""), role or "", text or ""))
    return {conv: [row[-2:] for row in sorted(rows)] for conv, rows in out.items()}


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Search all edits in the order of their cost and initials."""
    seen, names = set(), {2: "user", 3: "assistant"}
    faulty, cut = [], []
    for role, text in rows:
        faulty.append(not text.strip(WHITE) or (role, text) in seen)
        cut.append(int(not faulty[-1] and text.rstrip(WHITE)[-1] not in ".!?"))
        seen.add((role, text))
    heap, visits = [(0, "", 0, 0, [])], {}
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, audit, out
        visits[i, state] = visits.get((i, state), 0) + 1
        if visits[i, state] > 60:
            continue
        after = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, [*out, (names[after], "")]))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if not faulty[i]:
                if role[:1] == "s" and state == 0:
                    heapq.heappush(heap, (cost + cut[i], audit + "K", i + 1, 1, [*out, (role, text)]))
                if role[:1] == names[after][0]:
                    heapq.heappush(heap, (cost + cut[i], audit + "K", i + 1, after, [*out, (role, text)]))
                heapq.heappush(heap, (cost + 2 + cut[i], audit + "R", i + 1, after, [*out, (names[after], text)]))


@pytest.mark.parametrize("block_turns", [3, 1 << 14])
def test_repairs_are_the_cheapest(spark, talks, turns, block_turns):
    repair = Repair(turns, block_turns)
    report = {r.conv_id: r for r in repair.report().collect()}
    repaired: dict[int, list] = {}
    for r in sorted(repair.repaired().collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    rows = by_conversation(talks, lambda role: ROLE_ORDER.get(role[:1], 0))
    assert report.keys() == rows.keys()
    for conv, said in rows.items():
        if conv == 900:
            continue
        cost, audit, left = cheapest(said)
        assert (report[conv].cost, report[conv].audit) == (cost, audit), said
        assert repaired.get(conv, []) == left
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(said)]
        assert report[conv].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    # The long one begins with the assistant: its first turn goes, its last user turn gets an answer or goes too.
    assert report[900].truncated == 100 and set(report[900].audit) <= set("DIK") and len(repaired[900]) % 2 == 0


def test_repair_faults_are_counted_once(spark):
    said = [(1, 5, "user", "Hm"), (1, 5, "user", "Hm"), (1, 9, "user", "Hm"), (1, 9, "assistant", " "), (1, None, "user", "Yes."), (2, None, None, None)]
    rows = Repair(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).report()
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated) for r in rows.collect()}
    assert found == {1: (3, 1, 2, 1), 2: (0, 1, 0, 0)}


@pytest.mark.parametrize(("block_turns", "band"), [(3, 2), (1 << 14, 16)])
def test_prefix_tree_equals_counting_all_beginnings(spark, talks, turns, block_turns, band):
    silent = spark.createDataFrame([(950,), (0,), (None,)], "conv_id long")
    trie = PrefixTrie(turns, silent, block_turns, band)
    members: dict[tuple, list[int]] = {}
    rows = by_conversation(talks, lambda role: 0) | {950: []}
    for conv, said in rows.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    children: dict[tuple, int] = {}
    totals = {way: [0, 0] for way in members}
    for way in sorted(members, key=len, reverse=True):
        if not totals[way][0]:
            totals[way][0] = 1
        if way:
            totals[way][1] += (len(members[way]) - 1) * len(way[-1][1].split())
            children[way[:-1]] = children.get(way[:-1], 0) + 1
            totals[way[:-1]] = [a + b for a, b in zip(totals[way[:-1]], totals[way], strict=True)]
    wanted = {
        (min(m), len(w)): (min(members[w[:-1]]) if w else None, len(m), children.get(w, 0), *totals[w]) for w, m in members.items()
    }
    nodes = trie.nodes().collect()
    assert len(nodes) == len(wanted)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes} == wanted
    places = {bytes(r.code): (r.conv_id, r.depth) for r in nodes}
    ends = {r.conv_id: places[bytes(r.code)] for r in trie.ends().collect()}
    assert ends == {conv: (min(members[tuple(said)]), len(said)) for conv, said in rows.items()}


def test_without_conversations(spark, turns):
    none = turns.where("conv_id = -1")
    assert Repair(none).report().count() == Repair(none).repaired().count() == 0
    trie = PrefixTrie(none)
    assert trie.nodes().count() == trie.ends().count() == 0


def test_digests_follow_the_order_of_the_lines(spark):
    lines = [(g, i, None if i == 3 else f"{g}-{i}") for g in range(20) for i in range(50)]
    rows = spark.createDataFrame(lines, "g long, i long, t string").repartition(7)
    found = {r.g: r.sha256 for r in ordered_digests(rows, "g", "i", "t", ",").collect()}
    assert found == {g: hashlib.sha256(",".join(t or "" for h, _, t in lines if h == g).encode()).hexdigest() for g in range(20)}
