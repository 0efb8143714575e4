"""Repair the order of speakers in conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. What has been said so far puts it in one of four states: nothing
yet, after the system turn, after a user turn, after an assistant turn. Each turn can be
kept, given another role or deleted, and empty turns can be inserted, all at a cost.

The cheapest edits are found by divide and conquer: costs of all ways from the front and
from the back, four numbers each, meet in the middle; the best crossing there parts the
conversation in two, which are solved alike. So a conversation needs memory for its
turns and for a few numbers, not for a table of all states. The same procedure first runs
over blocks of turns (see ``turn_blocks``), then over the turns of each block.

Of equally cheap edits, those whose initials come first in ASCII order are chosen. To
tell them apart in the middle, the front also ranks its four best ways by their initials.
All of them end with the edit of the same turn, so none is the beginning of another and
the first difference decides, whatever follows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.turn_blocks import BLOCK_TURNS, mapped_rows, text_code, turn_blocks, with_context

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Cost to end a conversation in a state, and the insertions needed for it.
ENDINGS = {NOTHING: (0, ""), SYSTEM: (4, "II"), USER: (2, "I"), ASSISTANT: (0, "")}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

SOUND, CUT_OFF, BLANK, REPEATED = range(4)
#: Roles by their initials, as the states that follow them; 0 is any other role.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
WHITE = "\t\n\x0b\x0c\r "

# A step maps each state to the states that it can lead to, with the cost and a tie-breaker.
Step = dict[int, dict[int, tuple]]


def _answer(state: int) -> int:
    """The state after the next user or assistant turn."""
    return ASSISTANT if state == USER else USER


def _turn_step(role: int, fault: int) -> Step:
    """All useful edits of one turn, as initials: an insertion may come before the edit.

    Before a deletion none is needed: inserting later costs the same and comes first in order.
    """
    step: Step = {}
    for state in range(4):
        ways = [(state, DELETE, "D")]
        if fault in (SOUND, CUT_OFF):
            extra = TRUNCATED if fault == CUT_OFF else 0
            if role == SYSTEM and state == NOTHING:
                ways.append((SYSTEM, extra, "K"))
            for before, cost, inserted in ((state, extra, ""), (_answer(state), extra + INSERT, "I")):
                after = _answer(before)
                ways.append((after, cost, inserted + "K") if role == after else (after, cost + REROLE, inserted + "R"))
        step[state] = {}
        for after, cost, letters in ways:
            step[state][after] = min(step[state].get(after, (cost, letters)), (cost, letters))
    return step


STEPS = {(role, fault): _turn_step(role, fault) for role in range(4) for fault in range(4)}


def _advance(front: dict[int, tuple[int, int]], step: Step) -> dict[int, tuple[int, int]]:
    """Cost and rank of the best way to each state, one step further."""
    best: dict[int, tuple] = {}
    for state, (cost, rank) in front.items():
        for after, (more, tie) in step[state].items():
            way = (cost + more, rank, tie)
            if after not in best or way < best[after]:
                best[after] = way
    order = sorted(best, key=lambda state: best[state][1:])
    return {state: (best[state][0], rank) for rank, state in enumerate(order)}


def _retreat(back: dict[int, int], step: Step) -> dict[int, int]:
    """Least cost from each state to the end, one step earlier."""
    out = {}
    for state, ways in step.items():
        costs = [cost + back[after] for after, (cost, _) in ways.items() if after in back]
        if costs:
            out[state] = min(costs)
    return out


def crossings(steps: list[Step], start: int, back: dict[int, int]) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to the costs in ``back``."""
    out = [0] * len(steps)
    parts = [(0, len(steps), start, back)]
    while parts:
        low, high, start, back = parts.pop()
        if low == high:
            continue
        middle = max(low + 1, (low + high) // 2)
        front, rest = {start: (0, 0)}, back
        for i in range(low, middle):
            front = _advance(front, steps[i])
        for i in range(high - 1, middle - 1, -1):
            rest = _retreat(rest, steps[i])
        meet = min((s for s in front if s in rest), key=lambda s: (front[s][0] + rest[s], front[s][1]))
        out[middle - 1] = meet
        if middle - low > 1:
            parts.append((low, middle, start, {meet: 0}))
        parts.append((middle, high, meet, back))
    return out


def _ending_costs() -> dict[int, int]:
    return {state: cost for state, (cost, _) in ENDINGS.items()}


def _steps(items: list[dict]) -> list[Step]:
    return [STEPS[item["role"], item["fault"]] for item in items]


def _legal(before: int, after: int) -> bool:
    return after == USER and before in (SYSTEM, ASSISTANT) or (before, after) == (USER, ASSISTANT)


def _summary(items: list[dict]) -> list[int]:
    """A block as one step: costs and ranks between all states, then its outer roles."""
    steps, out = _steps(items), []
    for state in range(4):
        front = {state: (0, 0)}
        for step in steps:
            front = _advance(front, step)
        for after in range(4):
            out += front.get(after, (-1, -1))
    return [*out, items[0]["role"], items[-1]["role"]]


def _route(summaries: list[list[int]]) -> list[list[int]]:
    """For each block its first and last state, whether it is the last, and the role before it."""
    steps = []
    for numbers in summaries:
        ways = {(s, a): tuple(numbers[8 * s + 2 * a : 8 * s + 2 * a + 2]) for s in range(4) for a in range(4)}
        steps.append({s: {a: ways[s, a] for a in range(4) if ways[s, a][0] >= 0} for s in range(4)})
    states = [NOTHING, *crossings(steps, NOTHING, _ending_costs())]
    roles = [-1, *(numbers[-1] for numbers in summaries)]
    return [[states[i], states[i + 1], int(i == len(steps) - 1), roles[i]] for i in range(len(steps))]


def _solve(row: dict) -> Iterator[dict]:
    """The edits of one block and the turns that they leave."""
    items, (state, end, last, before) = row["items"], row["given"]
    steps, audit, left, illegal, cost = _steps(items), [], [], 0, 0
    for item, step, after in zip(items, steps, crossings(steps, state, {end: 0}), strict=True):
        price, letters = step[state][after]
        cost += price + DELETE * (item["copies"] - 1)
        audit.append(letters + "D" * (item["copies"] - 1))
        illegal += item["copies"] - 1 + (before != -1 and not _legal(before, item["role"]))
        for letter in letters:
            if letter == "D":
                continue
            state = SYSTEM if letter == "K" and item["role"] == SYSTEM else _answer(state)
            code = None if letter == "I" else item["code"]
            left.append({"edit": letter, "role": SPEAKERS.get(state) if letter != "K" else None, "code": code})
        state, before = after, item["role"]
    if last:
        price, letters = ENDINGS[state]
        cost += price
        for letter in letters:
            state = _answer(state)
            left.append({"edit": letter, "role": SPEAKERS[state], "code": None})
            audit.append(letter)
    yield {"conv_id": row["conv_id"], "block": row["block"], "audit": "".join(audit), "cost": cost, "illegal": illegal, "left": left}


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each different turn once, with its role, its first fault and how often it stands there.

    Equal turns of one conversation (same role and text) are copies of the first. Those
    with the same number are counted before anything is sent.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.rtrim(text, F.lit(WHITE))
    initial = F.substring(F.coalesce(F.col("role"), F.lit("")), 1, 1)
    role = F.coalesce(*[F.when(initial == letter, state) for letter, state in INITIALS.items()], F.lit(0))
    fault = F.when(bare == "", BLANK).when(F.substring(bare, -1, 1).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    plain = turns.select("conv_id", "turn", text_code("role", "text").alias("code"), role.alias("role"), fault.alias("fault"))
    counted = plain.groupBy("conv_id", "turn", "code", "role", "fault").agg(F.count("*").alias("copies"))
    # A struct, because the least of plain numbers would pass over a missing one, which comes first.
    firsts = counted.groupBy(F.col("conv_id").alias("conv"), F.col("code").alias("said")).agg(F.min(F.struct("turn")).alias("first"))
    same = (F.col("conv_id") == F.col("conv")) & (F.col("code") == F.col("said")) & F.col("turn").eqNullSafe(F.col("first.turn"))
    repeated = F.col("conv").isNull() & (F.col("fault") != BLANK)
    fault = F.when(repeated, REPEATED).otherwise(F.col("fault"))
    return counted.join(firsts, same, "left").select("conv_id", "turn", "role", "code", fault.alias("fault"), "copies")


class Repair:
    """The cheapest repair of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of their numbers, missing ones first; turns with one number in
    the order of role and a code of their text. NULL and empty texts are blank, and a role is
    known by its initial. Blank and repeated turns are always deleted. Rows without a
    ``conv_id`` belong to no conversation and are left out, further columns are ignored, and
    an empty table gives empty results.
    """

    def __init__(self, turns: DataFrame, block_turns: int = BLOCK_TURNS):
        self.turns = turns.where("conv_id is not null")
        self.blocks = turn_blocks(marked_turns(self.turns), ["turn", "role", "code"], block_turns)
        schema = "conv_id long, block long, audit string, cost long, illegal long, left array<struct<edit: string, role: string, code: binary>>"
        self.edits = mapped_rows(with_context(self.blocks, _summary, _route), _solve, schema).checkpoint()

    def report(self) -> DataFrame:
        """One row per conversation: its faults, and the initials and cost of its edits.

        ``audit`` holds K for a kept turn, R for a changed role, D for a deleted and I for an
        inserted turn; ``illegal`` counts neighbours that may not follow each other.
        """
        item = self.blocks.select("conv_id", F.inline("items"))
        n, fault = F.col("copies"), F.col("fault")
        copies = F.when(fault != BLANK, n - 1).otherwise(0)
        by_turn = item.groupBy("conv_id", "turn").agg(
            F.sum(F.when(fault == BLANK, n).otherwise(0)).alias("blank"),
            F.sum(F.when(fault == REPEATED, n).otherwise(copies)).alias("duplicate"),
            F.sum(F.when(fault == CUT_OFF, 1).otherwise(0)).alias("truncated"),
        )
        span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
        faults = by_turn.groupBy("conv_id").agg(
            F.coalesce(span, F.lit(0)).alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
        )
        parts = F.array_sort(F.collect_list(F.struct("block", "audit")))
        edits = self.edits.groupBy("conv_id").agg(
            F.sum("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"),
        )
        return faults.join(edits, "conv_id")

    def repaired(self) -> DataFrame:
        """The turns of the repaired conversations: ``conv_id, place, edit, role, text``.

        ``place`` orders the turns of a conversation. Inserted turns have an empty text.
        """
        left = self.edits.select("conv_id", "block", F.posexplode("left").alias("n", "turn"))
        left = left.select("conv_id", F.struct("block", "n").alias("place"), "turn.edit", F.col("turn.role").alias("new_role"), "turn.code")
        text = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        said = self.turns.select("conv_id", text_code("role", "text").alias("code"), text.alias("said"))
        texts = said.groupBy("conv_id", "code").agg(F.first("said").alias("said"))
        kept = left.where("code is not null").hint("merge").join(texts, ["conv_id", "code"])
        kept = kept.select("conv_id", "place", "edit", F.coalesce("new_role", "said.role").alias("role"), "said.text")
        return kept.unionByName(left.where("code is null").select("conv_id", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text")))
