"""Conversation repair against a plain search over all edits, with odd rows."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from cargowatch.llm.conversation_repair import cheapest_edits, repair_report

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def searched_edits(turns):
    """Least (cost, letters, repaired) for turns (role, text, doomed, truncated), trying edits in order of cost."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, letters, at, out = heapq.heappop(heap)
        initials = "".join(r[:1] for r, _ in out)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, letters, out
        if (at, initials[-1:]) in seen:
            continue
        seen.add((at, initials[-1:]))
        options = [("I", 3, 0, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text, doomed, truncated = turns[at]
            options.append(("D", 4, 1, None))
            if not doomed:
                options += [("K", 3 * truncated, 1, (role, text))] + [("R", 3 + 3 * truncated, 1, (r, text)) for r in ("user", "assistant")]
        for letter, price, step, said in options:
            new = out + ((said,) if said else ())
            if re.fullmatch(r"s?(ua)*u?", "".join(r[:1] or "-" for r, _ in new)):
                heapq.heappush(heap, (cost + price, letters + letter, at + step, new))


def expected(rows):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role, text, fault in (0, 1), fault == 2))
    numbers = [t for known, t, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, out = searched_edits(turns)
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_cheapest_edits_equal_a_search():
    dice = random.Random(5)
    for _ in range(1500):
        symbols = "".join(dice.choice("suaoSUAO-ua") for _ in range(dice.randrange(9)))
        roles = {"s": "system", "u": "user", "a": "assistant", "o": "other", "-": "user"}
        turns = [(roles[c.lower()], "", c == "-", c.isupper()) for c in symbols]
        assert cheapest_edits(symbols) == searched_edits(turns)[:2], symbols


def test_long_conversation_takes_linear_time():
    cost, letters = cheapest_edits("ua" * 20_000 + "u-S" * 10_000)
    assert len(letters) >= 70_000 and cost > 0


def made_up_conversations():
    """Made-up turns: faults, repeated rows, missing values, odd roles, a conversation without an id."""
    dice = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Hm. \t", "\x85", "é’s", "a\nb."]
    for conv in [None, *range(60)]:
        for turn in range(dice.randrange(1, 10)):
            row = (conv, dice.choice([turn, turn, turn, turn + 2, None]), dice.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), dice.choice(texts))
            yield from [row] * dice.choice([1, 1, 1, 2])


def test_report_equals_plain_python(spark):
    rows = list(made_up_conversations())
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {1000}], "conv_id long")
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    wanted = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == wanted


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).count() == 0


def test_text_columns_as_ids(spark):
    df = spark.createDataFrame([("x", 0, "user", "Hi.", None), ("x", 1, "assistant", "Yes.", None)], SCHEMA.replace("conv_id long", "conv_id string"))
    assert [r.audit for r in repair_report(df, df.select(F.col("conv_id"))).collect()] == ["KK"]
