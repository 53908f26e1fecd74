"""Cheapest repair of conversations: an optional system turn, then pairs of user and assistant turns.

Like a generalised LR parser, the repair keeps all parses of the turns read so far in one stack
graph. A parse may keep, delete or rerole the next turn, or insert turns before it, each at a
cost. What may follow depends on the top of a stack alone, so stacks with equal tops are merged
into that of least (cost, audit), and at most four are left after each turn.

A long conversation is cut into stretches. Each is parsed from every top that may precede it,
which gives a small table of costs; these tables are put together in order, and every stretch
then writes out its part of the cheapest repair. So no task holds a whole conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5  # costs; CUT_SHORT is that of leaving a truncated turn in
ROLES = {"u": "user", "a": "assistant"}
# Tops of a stack: nothing yet, a system turn, an open user turn, a finished exchange.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("done", "u"): "u", ("u", "a"): "done"}
TO_FINISH = {"": "", "done": "", "s": "ua", "u": "a"}
TOPS = tuple(TO_FINISH)
# From the cheapest stack, every other one's future can be had for two insertions and a deletion.
HOPELESS = 2 * INSERT + DELETE

Frontier = tuple[tuple[str, int], ...]
Turns = list[tuple[str, str | None, int]]


def _actions(top: str, initial: str, fault: str | None) -> Iterator[tuple[int, str, str, str]]:
    """What may be done with a turn: (cost, edits, roles of the turns that result, new top)."""
    yield DELETE, "D", "", top
    if fault in ("blank", "duplicate"):
        return
    for added in ("", *ROLES):
        before = SHIFT.get((top, added)) if added else top
        for edit, role, cost in (("K", initial, 0), *(("R", r, REROLE) for r in ROLES)):
            if (before, role) in SHIFT:
                cost += INSERT * len(added) + CUT_SHORT * (fault == "truncated")
                yield cost, "I" * len(added) + edit, added + role, SHIFT[before, role]


@functools.lru_cache(maxsize=1 << 16)
def read_turn(frontier: Frontier, initial: str, fault: str | None) -> tuple[Frontier, int, tuple[tuple[int, str, str], ...]]:
    """Take one turn into all stacks: (new tops, least cost, link of each new top).

    A frontier lists tops and their costs above the least one, in the order of their audits.
    Each audit ends with the edit of the same turn, so none begins another, and links that
    differ in their parent or edits keep that order whatever follows.
    """
    best: dict[str, tuple[int, int, str, str]] = {}
    for parent, (top, cost) in enumerate(frontier):
        for more, edits, roles, after in _actions(top, initial, fault):
            new = (cost + more, parent, edits, roles)
            best[after] = min(best.get(after, new), new)
    least = min(b[0] for b in best.values())
    order = sorted((t for t in best if best[t][0] - least <= HOPELESS), key=lambda t: best[t][1:])
    return tuple((t, best[t][0] - least) for t in order), least, tuple(best[t][1:] for t in order)


def parse(top: str, turns: Turns) -> tuple[list[tuple[str, int]], list[tuple[tuple[int, str, str], ...]]]:
    """Parse turns (role initial, fault, copies) on a stack: (tops with costs, links of each turn)."""
    frontier, total, links = ((top, 0),), 0, []
    for initial, fault, copies in turns:
        frontier, least, link = read_turn(frontier, initial, fault)
        total += least + DELETE * (copies - 1)  # further copies can only be deleted
        links.append(link)
    return [(t, c + total) for t, c in frontier], links


def _initial(role: str) -> str:
    return role[:1] if role.startswith(("s", "u", "a")) else ""


def _of(rows: list[dict]) -> Turns:
    return [(_initial(r["role"]), r["fault"], r["copies"]) for r in rows]


SUMMARY = (
    "first_turn bigint, last_turn bigint, turns bigint, first_role string, last_role string, "
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, tops array<string>, exits array<string>, costs array<bigint>"
)
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _legal(one: str, two: str) -> bool:
    return one + two in ("su", "ua", "au")


def _summary(rows: list[dict]) -> tuple:
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    initials = [r["role"][:1] for r in rows]
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = sum(not _legal(a, b) for a, b in zip(initials, initials[1:], strict=False))
    for r in rows:
        if r["fault"]:
            count[r["fault"]] += 1
        count["blank" if r["fault"] == "blank" else "duplicate"] += r["copies"] - 1
        illegal += r["copies"] - 1
    ways = [(top, *end) for top in TOPS for end in parse(top, _of(rows))[0]]
    ends = (turns[0], turns[-1]) if turns else (None, None)
    return *ends, len(set(turns)), initials[0], initials[-1], *count.values(), illegal, *map(list, zip(*ways, strict=True))


def _stretches(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row for each conversation in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_pylist()
        first = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1])]
        rows = pa.StructArray.from_arrays([batch.column(c) for c in ("turn", "role", "text", "fault", "copies")], ["turn", "role", "text", "fault", "copies"])
        read = batch.select(["turn", "role", "fault", "copies"]).to_pylist()
        summaries = zip(*(_summary(read[a:b]) for a, b in zip(first, [*first[1:], len(ids)], strict=True)), strict=True)
        at = pa.array(first)
        columns = [batch.column("conv_id").take(at), batch.column("at").take(at), pa.ListArray.from_arrays(pa.array([*first, len(ids)], pa.int32()), rows)]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, f.type) for c, f in zip(summaries, list(schema)[3:], strict=True))], schema.names)


def _choose(parts: list[dict]) -> list[dict]:
    """The stretches of one conversation, in order, each with the tops its cheapest repair goes between."""
    frontier, links = [("", 0)], []
    for part in parts:
        best: dict[str, tuple[int, int, int]] = {}
        for parent, (top, cost) in enumerate(frontier):
            for i, start in enumerate(part["tops"]):
                if start == top:
                    new = (cost + part["costs"][i], parent, i)
                    best[part["exits"][i]] = min(best.get(part["exits"][i], new), new)
        order = sorted(best, key=lambda t: best[t][1:])
        frontier = [(t, best[t][0]) for t in order]
        links.append([(best[t][1], t) for t in order])
    cost, at = min((c + INSERT * len(TO_FINISH[t]), i) for i, (t, c) in enumerate(frontier))
    out = []
    for part, link in zip(reversed(parts), reversed(links), strict=True):
        parent, end = link[at]
        out.append({"conv_id": part["conv_id"], "at": part["at"], "exit": end, "report": None})
        at = parent
    out.reverse()
    for before, now in zip([{"exit": ""}, *out], out, strict=False):
        now["top"] = before["exit"]
    report = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")} | {"cost": cost}
    report["illegal"] += sum(not _legal(a["last_role"], b["first_role"]) for a, b in zip(parts, parts[1:], strict=False))
    seen = [p for p in parts if p["turns"]]
    turns = sum(p["turns"] for p in seen) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(seen, seen[1:], strict=False))
    report["gaps"] = seen[-1]["last_turn"] - seen[0]["first_turn"] + 1 - turns if seen else 0
    out[-1]["report"] = report
    return out


def _plans(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Summaries sorted by conversation to the chosen way through each stretch."""
    parts: list[dict] = []
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            if parts and part["conv_id"] != parts[0]["conv_id"]:
                out += _choose(parts)
                parts = []
            parts.append(part)
        yield pa.RecordBatch.from_pylist(out, schema)
    if parts:
        yield pa.RecordBatch.from_pylist(_choose(parts), schema)


def _repair(rows: list[dict], top: str, end: str, last: bool) -> list[dict]:
    """The edits of one stretch between two tops, each with the turn it leaves."""
    tops, links = parse(top, _of(rows))
    at = [t for t, _ in tops].index(end)
    out = [{"edit": "I", "role": ROLES[r], "text": ""} for r in reversed(TO_FINISH[end] if last else "")]
    for row, link in zip(reversed(rows), reversed(links), strict=True):
        at, edits, roles = link[at]
        gone = {"edit": "D", "role": row["role"], "text": None}
        out += [gone] * (row["copies"] - 1)
        if edits == "D":
            out.append(gone)
            continue
        out.append({"edit": edits[-1], "role": row["role"] if edits[-1] == "K" else ROLES[roles[-1]], "text": row["text"]})
        out += [{"edit": "I", "role": ROLES[r], "text": ""} for r in reversed(roles[:-1])]
    return out[::-1]


def _edits(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("rows", "top", "exit")), (r is not None for r in batch.column("report").to_pylist()), strict=True)
        edits = pa.array([_repair(*r) for r in rows], schema.field("edits").type)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("at"), edits, batch.column("report")], schema.names)


def _arrow(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, at, edits, report`` for conversations (conv_id, turn, role, text).

    Turns are read by ``turn``, nulls first, equal ones by role and text. Each has at most one
    fault, the first that holds: blank, duplicate (role and text came before in the
    conversation) or truncated (no sentence end). Blank and duplicate turns must go, and
    truncated ones cost extra if they stay. Null roles and texts count as a space.

    A row holds a stretch of a conversation, ``at`` orders them. ``edits`` lists what was done,
    K(eep), R(erole), D(elete) or I(nsert), with the role and text that came out; of repairs
    with equal cost, the one whose letters sort first is taken. ``report`` stands on the last
    stretch of a conversation only: turn numbers missing between the first and last (gaps),
    turns with each fault, neighbours whose roles may not follow each other (illegal) and the
    cost. A null conv_id is a conversation of its own; an empty table returns no rows.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    shown = F.rtrim("text", F.lit(SPACES))
    rows = rows.withColumns({"shown": F.right(shown, F.lit(1)), "key": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))})
    again = (
        rows.groupBy(F.col("conv_id").alias("other"), "key").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    fault = (
        F.when(F.col("shown") == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate").when(~F.col("shown").isin(*".!?"), "truncated")
    )
    same = F.col("conv_id").eqNullSafe(F.col("other")) & (rows["key"] == again["key"])
    marked = rows.join(again, same, "left").select("conv_id", "turn", "role", "text", fault.alias("fault"), "copies")
    ordered = marked.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    row = "struct<turn:bigint,role:string,text:string,fault:string,copies:bigint>"
    ddl = f"conv_id {kind}, at bigint, rows array<{row}>, {SUMMARY}"
    schema = _arrow(turns.sparkSession, ddl)
    parts = cut_lineage(ordered.withColumn("at", F.monotonically_increasing_id()).mapInArrow(lambda b: _stretches(b, schema), ddl), "conversations")

    report = f"struct<{','.join(f'{k}:bigint' for k in REPORT)}>"
    plan = f"conv_id {kind}, at bigint, top string, exit string, report {report}"
    plan_schema = _arrow(turns.sparkSession, plan)
    plans = parts.drop("rows").repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(lambda b: _plans(b, plan_schema), plan)
    out = f"conv_id {kind}, at bigint, edits array<struct<edit:string,role:string,text:string>>, report {report}"
    out_schema = _arrow(turns.sparkSession, out)
    return parts.select("at", "rows").join(plans, "at").mapInArrow(lambda b: _edits(b, out_schema), out)


def repair_digest(repaired: DataFrame) -> DataFrame:
    """One row for each repaired conversation: its report, audit and a hash of what is left.

    ``repaired_sha256`` covers ``role:text`` of all turns left, joined by line ends. It is taken
    stretch by stretch, so a long conversation passes through a task without being held.
    """
    left = F.filter("edits", lambda e: e["edit"] != "D")
    text = F.when(F.size(left) > 0, F.array_join(F.transform(left, lambda e: F.concat(e["role"], F.lit(":"), e["text"])), "\n"))
    parts = repaired.select("conv_id", "at", "report", F.array_join("edits.edit", "").alias("audit"), text.alias("text"))
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, {', '.join(f'{k} bigint' for k in REPORT)}, audit string, repaired_sha256 string"
    schema = _arrow(repaired.sparkSession, ddl)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, audit = hashlib.sha256(), []
        begun = False
        for batch in batches:
            out = []
            for part in batch.to_pylist():
                audit.append(part["audit"])
                if part["text"] is not None:
                    total.update((("\n" if begun else "") + part["text"]).encode("utf-8", "surrogatepass"))
                    begun = True
                if part["report"]:  # the last part
                    out.append({"conv_id": part["conv_id"], **part["report"], "audit": "".join(audit), "repaired_sha256": total.hexdigest()})
                    total, audit, begun = hashlib.sha256(), [], False
            yield pa.RecordBatch.from_pylist(out, schema)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(digests, ddl)
