"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant in
turn, ending with the assistant. Turns that are blank or repeat an earlier one must go.
Every turn is one of nine symbols, and the costs from there to the end form a vector over
the four states of that pattern. Only a few vectors differ by more than a constant, so a
table holds, for every vector after a block of ``BLOCK`` symbols, the one before it:

1. Blocks are looked up from the last to the first.
2. Each block is then expanded backward turn by turn, which gives every turn the vector
   after it, and the edits are read forward. Of equally cheap edits the first letter in the
   alphabet wins, so the result doesn't depend on how turns fall into blocks.

Turns are sorted over all tasks by conversation and turn. A conversation that lies within a
task is repaired there. One that is cut, or has more than ``STRETCH`` turns, is handled as
stretches: each has a small summary, and these tell where a stretch starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.session import checkpoint

BLOCK = 4
STRETCH = 5_000  # turns that are handled at once
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # costs; the last is for each turn kept without an end

# states: nothing yet, after a system, user or assistant turn
MOVES = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
FILL = (2, 2, 3, 2)  # where an inserted or re-roled turn leads; only one role fits each state
END = (0, 6, 3, 0)  # cost of the turns still to be inserted at the end
ROLES = {2: "user", 3: "assistant"}
SYMBOLS = 9  # 0: must go; 1 to 4: system, user, assistant, other; 5 to 8: the same, cut off

LEGAL = {"su", "ua", "au"}
HEAD = "conv_id long, part long, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, first_role string, last_role string"
STRETCHES = f"{HEAD}, whole boolean, symbols binary, roles array<string>, texts array<string>, edits string, cost long"


def _before(after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a turn from those after it, and for each state the edits up to this turn and the state they lead to."""
    role, extra = "suax"[(symbol - 1) % 4], CUT_OFF if symbol > 4 else 0
    options = []
    for state in range(4):
        found = {"D": (DELETE + after[state], state)}
        if symbol:
            kept = MOVES.get(role, (None,) * 4)[state]
            if kept is not None:
                found["K"] = (extra + after[kept], kept)
            found["R"] = (REROLE + extra + after[FILL[state]], FILL[state])
        options.append(found)
    costs = [min(c for c, _ in found.values()) for found in options]
    for _ in range(4):
        costs = [min(c, INSERT + costs[FILL[s]]) for s, c in enumerate(costs)]
    paths = []
    for state in range(4):
        edits, at = "", state
        while not edits or edits[-1] == "I":
            found = options[at] | {"I": (INSERT + costs[FILL[at]], FILL[at])}
            letter = min(k for k, (c, _) in found.items() if c == costs[at])
            edits, at = edits + letter, found[letter][1]
        paths.append((edits, at))
    return tuple(costs), paths


class BlockTables:
    """For each vector and block of symbols: the vector before the block, and where each state leads."""

    def __init__(self):
        self.vectors, self.paths, before = [END], [], []
        for vector in self.vectors:  # grows until no new vector turns up
            row = [_before(vector, s) for s in range(SYMBOLS)]
            shifted = [tuple(c - min(costs) for c in costs) for costs, _ in row]
            self.vectors += [v for v in dict.fromkeys(shifted) if v not in self.vectors]
            before.append([self.vectors.index(v) for v in shifted])
            self.paths.append([paths for _, paths in row])
        self.one = np.array(before)
        leads = np.array([[[state for _, state in paths] for paths in row] for row in self.paths])
        self.block, self.leads = self.one, leads
        for _ in range(BLOCK - 1):  # a further symbol in front
            at = self.block[:, None, :]
            symbol = np.arange(SYMBOLS)[None, :, None]
            block = self.one[at, symbol]
            through = np.take_along_axis(self.leads[:, None], leads[at, symbol], 3)
            self.block, self.leads = block.reshape(len(before), -1), through.reshape(len(before), -1, 4)
        self.one_leads = leads

    def cut(self, symbols: bytes) -> list[tuple[int, int, int]]:
        """Whole blocks counted from the end, last first: start, stop, code; single symbols are left in front."""
        values = np.frombuffer(symbols, np.uint8)[len(symbols) % BLOCK :].reshape(-1, BLOCK)
        codes = values @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        first = len(symbols) % BLOCK
        blocks = [(first + i * BLOCK, first + (i + 1) * BLOCK, int(c)) for i, c in enumerate(codes)]
        return blocks[::-1]

    def summary(self, symbols: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For every vector after the stretch: the one before it, and where each state at its start leads."""
        vector, leads = np.arange(len(self.vectors)), np.tile(np.arange(4), (len(self.vectors), 1))
        steps = [(self.block, self.leads, c) for _, _, c in self.cut(symbols)]
        steps += [(self.one, self.one_leads, s) for s in symbols[: len(symbols) % BLOCK][::-1]]
        for before, through, code in steps:
            leads = np.take_along_axis(leads, through[vector, code], 1)
            vector = before[vector, code]
        return vector, leads

    def edits(self, symbols: bytes, vector: int = 0, state: int = 0, last: bool = True) -> list[str]:
        """The letters up to each turn; after the last stretch also those of turns inserted at its end."""
        blocks = []
        for start, stop, code in self.cut(symbols):
            blocks.append((start, stop, vector))
            vector = self.block[vector, code]
        if len(symbols) % BLOCK:
            blocks.append((0, len(symbols) % BLOCK, vector))
        out = []
        for start, stop, vector in reversed(blocks):
            after = [vector]
            for symbol in symbols[start + 1 : stop][::-1]:
                after.append(self.one[after[-1], symbol])
            for symbol, vector in zip(symbols[start:stop], after[::-1]):
                letters, state = self.paths[vector][symbol][state]
                out.append(letters)
        return out + ["I" * (END[state] // INSERT)] if last else out


@cache
def tables() -> BlockTables:
    return BlockTables()


def apply_edits(roles: list[str], texts: list[str], edits: list[str], state: int = 0) -> tuple[list[str], list[str]]:
    """The repaired roles and texts."""
    new_roles, new_texts = [], []
    for i, letters in enumerate(edits):
        for letter in letters:
            if letter == "D":
                continue
            kept = MOVES.get(roles[i][:1], (None,) * 4)[state] if letter == "K" else None
            state = FILL[state] if kept is None else kept
            new_roles.append(roles[i] if letter == "K" else ROLES[state])
            new_texts.append("" if letter == "I" else texts[i])
    return new_roles, new_texts


def _finished(row: dict, vector: int = 0, state: int = 0, last: bool = True) -> dict:
    edits = tables().edits(row["symbols"], vector, state, last)
    letters = "".join(edits)
    cut_off = sum(s > 4 and e[-1] != "D" for s, e in zip(row["symbols"], edits))
    cost = DELETE * letters.count("D") + INSERT * letters.count("I") + REROLE * letters.count("R") + CUT_OFF * cut_off
    roles, texts = apply_edits(row["roles"], row["texts"], edits, state)
    return row | {"roles": roles, "texts": texts, "edits": letters, "cost": cost}


def _described(part: int, whole: bool, turns: list[tuple]) -> dict:
    """One stretch of a conversation: its faults, the facts that its neighbours need, and its symbols."""
    counts, symbols = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray()
    for _, _, role, text, again in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if again else "truncated" if words[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        place = "sua".find(role[:1]) if role else -1
        symbols.append(0 if fault in ("blank", "duplicate") else (place if place >= 0 else 3) + (5 if fault else 1))
    roles, numbers = [t[2] for t in turns], [t[1] for t in turns if t[1] is not None]
    return counts | {
        "conv_id": turns[0][0],
        "part": part,
        "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in pairwise(roles)),
        "turns": len(set(numbers)),
        "first_turn": numbers[0] if numbers else None,
        "last_turn": numbers[-1] if numbers else None,
        "first_role": roles[0][:1],
        "last_role": roles[-1][:1],
        "whole": whole,
        "symbols": bytes(symbols),
        "roles": roles,
        "texts": [t[3] for t in turns],
    }


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split(" ") for f in STRETCHES.split(", "))])


def repair_conversations(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Stretches of repaired conversations, from turns (conv_id, turn, role, text).

    A row has the repaired ``roles`` and ``texts``, the ``edits`` (K keep, R give another
    role, D delete, I insert), their ``cost`` and counts of the faults found. A conversation
    has one row (``whole``) or several, in the order of ``part``.

    Turns go by number, null first, and under one number by role and text. A null role or
    text is one space. Turns without conv_id form one conversation. Repeated rows are
    duplicates, which are deleted. An empty table gives an empty one.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.withColumn("again", F.row_number().over(same) > 1)
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text", "again"]
    dealt = marked.repartitionByRange(n, "conv_id", "turn", F.xxhash64("role", "text")).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches() -> Iterator[dict]:
            task = TaskContext.get().partitionId()
            part, held, begun = task << 32, [], task == 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    other = held and held[0][0] != row[0]
                    if other or len(held) == stretch:
                        found = _described(part, bool(other and begun), held)
                        yield _finished(found) if found["whole"] else found
                        part, held, begun = part + 1, [], bool(other)
                    held.append(row)
            if held:
                yield _described(part, False, held)

        yield from _batches(stretches(), _schema())

    found = checkpoint(dealt.mapInArrow(pack, STRETCHES))
    cut = found.where("not whole")

    def place(parts: pd.DataFrame) -> pd.DataFrame:
        """The vector after each stretch of a conversation and the state at its start."""
        parts = parts.sort_values("part")
        summaries = [(np.frombuffer(v, np.uint8), np.frombuffer(s, np.uint8).reshape(-1, 4)) for v, s in zip(parts["vectors"], parts["leads"])]
        vectors, states = [0], [0]
        for before, _ in reversed(summaries[1:]):
            vectors.append(before[vectors[-1]])
        for vector, (_, leads) in zip(vectors[::-1], summaries):
            states.append(leads[vector, states[-1]])
        last = parts["part"] == parts["part"].max()
        return pd.DataFrame({"part": parts["part"], "vector": vectors[::-1], "state": states[:-1], "last": last})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, symbols = (c.to_pylist() for c in batch.columns)
            both = [tuple(x.astype(np.uint8).tobytes() for x in tables().summary(s)) for s in symbols]
            arrays = [pa.array(ids, pa.int64()), pa.array(parts, pa.int64()), *(pa.array([b[i] for b in both], pa.binary()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "part", "vectors", "leads"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield _finished(row, row.pop("vector"), row.pop("state"), row.pop("last"))

        yield from _batches(repaired(), _schema())

    summaries = cut.select("conv_id", "part", "symbols").mapInArrow(summarise, "conv_id long, part long, vectors binary, leads binary")
    placed = summaries.groupBy("conv_id").applyInPandas(place, "part long, vector long, state long, last boolean")
    return found.where("whole").union(cut.join(placed, "part").select(*cut.columns, "vector", "state", "last").mapInArrow(finish, STRETCHES))


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summarise_repairs(stretches: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost, all edits and a digest of the repaired turns.

    The digest is SHA-256 over ``role:text`` lines. It is taken where a conversation is
    whole; the stretches of others pass through one task in order, one at a time.
    """
    lines = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit(":"), t)), "\n")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0))
    faults = ["blank", "duplicate", "truncated", "illegal"]
    whole = stretches.where("whole").select("conv_id", gaps.alias("gaps"), *faults, "cost", F.col("edits").alias("audit"), F.sha2(lines, 256).alias("repaired_sha256"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            total = None
            for row in (r for batch in batches for r in batch.to_pylist()):
                if total is None or total["conv_id"] != row["conv_id"]:
                    if total is not None:
                        yield _closed(total)
                    total = {"conv_id": row["conv_id"], "audit": [], "hash": hashlib.sha256(), "begun": False, "turns": 0}
                    total |= dict.fromkeys([*faults, "cost"], 0) | dict.fromkeys(["first", "last", "role"])
                _add(total, row, faults)
            if total is not None:
                yield _closed(total)

        kinds = [(f.split(" ")[0], pa.string() if f.endswith("string") else pa.int64()) for f in SUMMARY.split(", ")]
        yield from _batches(conversations(), pa.schema(kinds))

    cut = stretches.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.union(cut.mapInArrow(fold, SUMMARY))


def _add(total: dict, row: dict, faults: list[str]) -> None:
    for name in [*faults, "cost"]:
        total[name] += row[name]
    if total["role"] is not None:
        total["illegal"] += total["role"] + row["first_role"] not in LEGAL
    total["role"] = row["last_role"]
    if row["first_turn"] is not None:
        total["turns"] += row["turns"] - (row["first_turn"] == total["last"])
        total["first"] = row["first_turn"] if total["first"] is None else total["first"]
        total["last"] = row["last_turn"]
    total["audit"].append(row["edits"])
    for role, text in zip(row["roles"], row["texts"]):
        total["hash"].update(f"{chr(10) if total['begun'] else ''}{role}:{text}".encode())
        total["begun"] = True


def _closed(total: dict) -> dict:
    gaps = 0 if total["first"] is None else total["last"] - total["first"] + 1 - total["turns"]
    return total | {"gaps": gaps, "audit": "".join(total["audit"]), "repaired_sha256": total["hash"].hexdigest()}
