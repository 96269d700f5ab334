"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn, without blank
or repeated turns.  Every turn can be kept, given another role or deleted, and empty turns can be inserted.  The
ways through these edits form a lattice with whole costs: one layer for each turn, one node for each role that the
repaired conversation may have ended with.

An auction finds the shortest ways.  Every node has a price, at first the least price of the layer behind it.  A path grows from its end node along the
cheapest arc if the node's price equals that arc's cost and the price behind it; else the price rises to that sum
and the path gives up the node.  Paths start from the last layer backwards and stop where a price is final, so that
all prices converge after a few steps a turn.  Then every arc whose cost is the difference of its prices is tight and
lies on a shortest way, and the edits are read off along tight arcs, the first letter first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3  # for a turn that stays though its text breaks off

START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_ENDS = (START, ASSISTANT)
DOOMED = "-"  # the symbol of a turn that must go

Arc = tuple[str, int, int, int]


def next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _arcs(symbol: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open to a turn: letter, cost, layers on, next state.  An upper-case symbol marks a truncated turn."""
    found = [(INSERT, COSTS[INSERT], 0, next_speaker(state))]
    if symbol:
        found.append((DELETE, COSTS[DELETE], 1, state))
    if symbol and symbol != DOOMED:
        extra = TRUNCATED_COST * symbol.isupper()
        found.append((REROLE, COSTS[REROLE] + extra, 1, next_speaker(state)))
        if symbol.lower() in FOLLOWS[state]:
            found.append((KEEP, COSTS[KEEP] + extra, 1, FOLLOWS[state][symbol.lower()]))
    return sorted(found)


ARCS: dict[str, list[list[Arc]]] = {symbol: [_arcs(symbol, state) for state in range(4)] for symbol in ["", DOOMED, *"suaoSUAO"]}


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as symbols; of equally cheap ones, the least letters."""
    n = len(symbols)
    prices = [[0, 0, 0, 0] for _ in range(n + 1)]
    for layer in range(n, -1, -1):
        arcs = ARCS[symbols[layer] if layer < n else ""]
        here, after = prices[layer], prices[min(layer + 1, n)]
        here[:] = [min(after)] * 4
        final = set(SOUND_ENDS) if layer == n else set()
        for origin in range(4):
            path = [origin]
            while path[-1] not in final:
                node = path[-1]
                price, step, state = min((cost + (after if on else here)[to], on, to) for _, cost, on, to in arcs[node])
                if here[node] < price:
                    here[node] = price
                    if len(path) > 1:
                        path.pop()
                elif step:
                    break
                else:
                    path.append(state)
            final.update(path)
    letters, layer, state = [], 0, START
    while layer < n or state not in SOUND_ENDS:
        for letter, cost, on, to in ARCS[symbols[layer] if layer < n else ""][state]:
            if prices[layer][state] == cost + prices[layer + on][to]:
                letters.append(letter)
                layer, state = layer + on, to
                break
    return prices[0][START], "".join(letters)


_short_edits = lru_cache(1 << 16)(cheapest_edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations one after another, each in the order of its turns."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("_rank"), F.col("turn").asc_nulls_first(), "role", "text")


def _plain(conversations: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled, F.lit(1).alias("_rank"))


def _last_character(text: Column) -> Column:
    return F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)


def _audit(turns: list[tuple]) -> tuple:
    """Faults and edits of one conversation's turns: (turn, role, digest, last character)."""
    seen, symbols, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, digest, last in turns:
        fault = "blank" if not last else "duplicate" if (role, digest) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, digest))
        if fault:
            counts[fault] += 1
        symbol = role[:1] if role[:1] in tuple("sua") else "o"
        symbols.append(DOOMED if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
    known = [t for t, *_ in turns if t is not None]
    gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters = (_short_edits if len(symbols) <= 64 else cheapest_edits)("".join(symbols))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend its structure.

    Turns are taken by ``turn``, nulls first, equal ones by role and text; a null role or text counts as one space.
    A turn's first fault counts: blank, duplicate (role and text seen earlier), truncated (no closing ``.!?``).
    ``gaps`` are missing turn numbers, ``illegal`` counts neighbours whose roles can't follow each other.  ``audit``
    has a letter for every edit: Keep, Rerole, Delete, Insert.  Rows without conv_id form one conversation.  Other
    columns are ignored; an empty table gives no rows.

    Texts stay in Spark: a worker holds a conversation's roles, digests and prices, some hundred bytes a turn.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", kind), *((c.split()[0], pa.int64()) for c in FAULTS.split(", ")), ("audit", pa.string())])
        out, turns, current = [], [], None
        for batch in batches:
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv != current:
                    out.append((current, *_audit(turns)))
                    turns = []
                current = conv
                turns.append(turn)
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if turns:
            out.append((current, *_audit(turns)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    kind = pa.string() if id_type == "string" else pa.int64()
    turns = _in_order(_plain(conversations)).select("conv_id", "turn", "role", F.unhex(F.sha2("text", 256)), _last_character(F.col("text")))
    return turns.mapInArrow(audit, f"conv_id {'string' if id_type == 'string' else 'long'}, {FAULTS}, audit string")


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every mended conversation: conv_id, position (from 0), role, text.

    ``audits`` comes from :func:`audit_conversations` over the same rows.  Each conversation's turns stand together
    and in order within a partition of the result.  They stream past its edits, so no task holds a whole conversation.
    """
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("_rank"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, position, state = "", 0, 0, START
        for batch in batches:
            ids, places, roles, texts = [], [], [], []

            def say(conv, role, text):
                nonlocal position, state
                ids.append(conv), places.append(position), roles.append(role), texts.append(text)
                position, state = position + 1, FOLLOWS[state][role[:1]]

            def insert(conv):
                nonlocal at
                while letters[at : at + 1] == INSERT:
                    say(conv, ROLES[next_speaker(state)], "")
                    at += 1

            for conv, role, text, rank in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "_rank"))):
                if rank == 0:
                    letters, at, position, state = text, 0, 0, START
                else:
                    letter, at = letters[at], at + 1
                    if letter != DELETE:
                        say(conv, role if letter == KEEP else ROLES[next_speaker(state)], text)
                insert(conv)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())], names=["conv_id", "position", "role", "text"])

    id_type = audits.schema["conv_id"].dataType.simpleString()
    rows = _in_order(_plain(conversations).unionByName(edits))
    return rows.mapInArrow(mend, f"conv_id {id_type}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every mended conversation's ``role:text`` lines, straight from :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        ids.append(current), digests.append(running.hexdigest())
                    current, running = conv, hashlib.sha256()
                running.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
            kind = batch["conv_id"].type
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(conversations: DataFrame, all_ids: DataFrame) -> DataFrame:
    """Faults, edits and digest for each conv_id of ``all_ids``; one without turns has no faults and an empty digest."""
    audits = audit_conversations(conversations)
    parts = [audits, conversation_digests(repaired_turns(conversations, audits))]
    joined = all_ids.select("conv_id").distinct()
    for part in parts:
        joined = joined.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c.split()[0]), F.lit(0)).alias(c.split()[0]) for c in FAULTS.split(", ")]
    nothing = hashlib.sha256().hexdigest()
    return joined.groupBy("conv_id").agg(*counts, F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"))
