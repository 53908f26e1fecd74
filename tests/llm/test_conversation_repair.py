import hashlib
import itertools
import random
import re

import pytest

from sportframe.llm.conversation_repair import repair_conversations, repair_digest

GRAMMAR = re.compile("(s?(ua)+)?")
SPACES = " \t\n\x0b\x0c\r"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        shown = text.strip(SPACES)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def options(row, fault):
    _, role, text = row
    yield 2, "D", "", []
    if fault not in ("blank", "duplicate"):
        late = 5 if fault == "truncated" else 0
        yield late, "K", role[:1], [(role, text)]
        yield 1 + late, "R", "u", [("user", text)]
        yield 1 + late, "R", "a", [("assistant", text)]


def inserts(most):
    for n in range(most + 1):
        for roles in itertools.product(("user", "assistant"), repeat=n):
            yield 5 * n, "I" * n, "".join(r[0] for r in roles), [(r, "") for r in roles]


def cheapest(rows, faults):
    """All repairs with up to two insertions in each place, or, for longer ones, the best for each state."""
    best = {"": (0, "", "", [])}  # by roles so far for short conversations, else by their last two
    short = len(rows) < 4
    for row, fault in [*zip(rows, faults, strict=True), (None, None)]:
        new = {}
        for cost, audit, roles, left in best.values():
            for add in inserts(2):
                for act in options(row, fault) if row else [(0, "", "", [])]:
                    option = tuple(a + b + c for a, b, c in zip((cost, audit, roles, left), add, act, strict=True))
                    done = option[2]
                    if not short:
                        if not any(GRAMMAR.fullmatch(done + end) for end in ("", "a", "ua")):
                            continue
                        done = (done == "", done[-1:])
                    if done not in new or option[:2] < new[done][:2]:
                        new[done] = option
        best = new
    return min(o for o in best.values() if GRAMMAR.fullmatch(o[2]))


def plain(conversations):
    out = []
    for conv, rows in conversations.items():
        rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults = faults_of(rows)
        cost, audit, _, left = cheapest(rows, faults)
        turns = [r[0] for r in rows if r[0] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
        text = "\n".join(f"{r}:{x}" for r, x in left)
        out.append((conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up():
    """Conversations made up for the test: short ones in every state of disorder and a few long ones."""
    rng = random.Random(11)
    texts = ["Hi.", "Why?", "no end", "", " \n", "Ünd. ", "stop. then", None, "Hi."]
    out = {}
    for conv in range(150):
        n = rng.choice((1, 2, 3)) if conv < 120 else rng.randrange(5, 40)
        roles = ("user", "assistant", "user", "assistant", "system", "tool", None)
        rows = [(rng.choice((i, i, i, i + 1, None)), rng.choice(roles), rng.choice(texts) if conv % 3 else f"Text {i}.") for i in range(n)]
        out[conv] = rows + [rows[0]] * rng.choice((0, 0, 0, 2))
    out[None] = [(1, "user", "Hi."), (2, "assistant", "Yes.")]
    return {k: v[:3] if isinstance(k, int) and k < 120 else v for k, v in out.items()}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_equal_all_possible_ones(spark, batch):
    conversations = made_up()
    rows = [(c, *r, "extra") for c, turns in conversations.items() for r in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(4)
    key, old = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set(key, batch)  # few turns a batch cut conversations into many stretches
        got = repair_digest(repair_conversations(turns)).collect()
    finally:
        spark.conf.set(key, old)
    assert sorted(map(tuple, got), key=str) == plain(conversations)


def test_edits_tell_what_came_out(spark):
    rows = [(1, 1, "user", "One."), (1, 2, "user", "Two."), (1, 3, "user", " ")]  # turns made up for the test
    (row,) = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(e) for e in row.edits] == [("K", "user", "One."), ("R", "assistant", "Two."), ("D", "user", None)]
    assert row.report.asDict() == {"gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 2, "cost": 3}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digest(repair_conversations(turns)).collect() == []
