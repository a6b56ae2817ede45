"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
The cheapest edits that make one are found by divide and conquer: costs of the four states (empty,
after the system, a user, an assistant turn) run forwards from the begin and backwards from the end,
meet in the middle, and the state where they meet cheapest splits the task in two.  Only two cost
vectors are held at a time.  A long conversation is cut into pieces that lie on many tasks; every piece
is summed up by its costs from state to state, the same search runs over these sums, and then each
piece is solved by itself.

Edits are written as letters: K keeps a turn, R gives it another role, D deletes it, I inserts one
without text.  Of equally cheap edits, the first in ASCII order are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.session import cut_lineage

#: Turns in one piece of a conversation, at most.
PIECE = 20_000
KEEP, INSERT, REROLE, DELETE, CUT_OFF = 0, 2, 2, 3, 1
FAR = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted turn, and cost and letters of the insertions that end a conversation.
_INSERTED = (USER, USER, ASSISTANT, USER)
_ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

#: For each state before (row) and after (column): cost, place in ASCII order within the row, and letters.
Step = tuple[tuple[tuple[int, int, str], ...], ...]


@lru_cache(maxsize=None)
def turn_step(code: str) -> Step:
    """What one turn costs from state to state.

    ``code`` is the first letter of its role, in upper case for a turn that is cut off, or ``-`` for one
    that has to go.
    """
    extra = CUT_OFF if code.isupper() else 0
    rows = []
    for before in range(4):
        found: dict[int, tuple[int, str]] = {}
        state = before
        for inserted in range(4):
            ways = [(DELETE, "D", state)]
            if code != "-":
                ways.append((REROLE + extra, "R", _INSERTED[state]))
                kept = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None, "a": ASSISTANT if state == USER else None}.get(code.lower())
                if kept is not None:
                    ways.append((KEEP + extra, "K", kept))
            for cost, letter, after in ways:
                way = (inserted * INSERT + cost, "I" * inserted + letter)
                found[after] = min(found.get(after, way), way)
            state = _INSERTED[state]
        order = sorted(found, key=lambda s: found[s][1])
        rows.append(tuple((found[s][0], order.index(s), found[s][1]) if s in found else (FAR, 4, "") for s in range(4)))
    return tuple(rows)


def _ahead(steps: Sequence[Step], first: int) -> list[tuple[int, int]]:
    """For each state after all steps: least cost from the state ``first``, and the ASCII order of its letters.

    Letters up to the same turn all end with that turn's edit, so none begins another one and their
    order settles the order of whatever follows.
    """
    costs = [(0, 0) if s == first else (FAR, 4) for s in range(4)]
    for step in steps:
        ways = [min((costs[p][0] + step[p][s][0], costs[p][1], step[p][s][1]) for p in range(4)) for s in range(4)]
        order = sorted(range(4), key=lambda s: (ways[s][0] >= FAR, ways[s][1:]))
        costs = [(min(ways[s][0], FAR), order.index(s)) for s in range(4)]
    return costs


def _behind(steps: Sequence[Step], last: int) -> list[int]:
    """For each state before all steps: least cost to the state ``last``."""
    costs = [0 if s == last else FAR for s in range(4)]
    for step in reversed(steps):
        costs = [min(step[p][s][0] + costs[s] for s in range(4)) for p in range(4)]
    return costs


def crossings(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """The state after each step on the cheapest way from ``first`` to ``last``, found by halves."""
    out, waiting = [], [(0, len(steps), first, last)]
    while waiting:
        begin, end, before, after = waiting.pop()
        if end - begin == 1:
            out.append(after)
        elif end > begin:
            middle = (begin + end) // 2
            ahead, behind = _ahead(steps[begin:middle], before), _behind(steps[middle:end], after)
            met = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
            waiting += [(middle, end, met, after), (begin, middle, before, met)]
    return out


def last_state(steps: Sequence[Step]) -> tuple[int, int]:
    """Cost of the cheapest repair, and the state after its last turn."""
    ahead = _ahead(steps, START)
    cost, _, state = min((ahead[s][0] + _ENDING[s][0], ahead[s][1], s) for s in range(4))
    return cost, state


@lru_cache(maxsize=50_000)
def _short_letters(codes: str, first: int, last: int) -> str:
    return _letters(codes, first, last)


def _letters(codes: str, first: int, last: int) -> str:
    steps = [turn_step(c) for c in codes]
    states = crossings(steps, first, last)
    return "".join(step[p][s][2] for step, p, s in zip(steps, [first, *states], states))


def _sum_up(steps: Sequence[Step]) -> list[int]:
    """Costs and orders from state to state of all steps together, as 32 numbers."""
    return [number for first in range(4) for pair in _ahead(steps, first) for number in pair]


@lru_cache(maxsize=50_000)
def _short_sum(codes: str) -> list[int]:
    return _sum_up([turn_step(c) for c in codes])


def _as_step(numbers: Sequence[int]) -> Step:
    return tuple(tuple((numbers[8 * p + 2 * s], numbers[8 * p + 2 * s + 1], "") for s in range(4)) for p in range(4))


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[dict]]:
    """Rows of the same first column in a row, ``most`` at a time."""
    run: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if run and (run[0]["conv_id"] != row["conv_id"] or len(run) == most):
                yield run
                run = []
            run.append(row)
    if run:
        yield run


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Rows as a batch of the columns that ``schema`` names."""
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, _ARROW[kind]) for name, kind in (c.split(" ") for c in schema.split(", "))]))


_PIECES = "conv_id long, piece long, codes string, keys array<long>, roles array<string>, blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, step array<long>"


def _pieces(most: int):
    """Cut each conversation's turns, which come in order, into pieces and judge every turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        out = []
        for turns in _runs(batches, most):
            codes, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
            for row in turns:
                own = (row["conv_id"], row["turn"], row["role"], row["key"])
                fault = "blank" if row["blank"] else "duplicate" if row["later"] or own == before else "truncated" if row["truncated"] else None
                before = own
                initial = row["role"][:1]
                code = initial if initial and initial in "sua" else "x"
                codes.append("-" if fault in ("blank", "duplicate") else code.upper() if fault else code)
                if fault:
                    faults[fault] += 1
            initials = [row["role"][:1] for row in turns]
            code = "".join(codes)
            out.append(
                {"conv_id": turns[0]["conv_id"], "piece": turns[0]["row"], "codes": code, "keys": [r["key"] for r in turns], "roles": [r["role"] for r in turns], **faults}
                | {"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "first_role": initials[0], "last_role": initials[-1]}
                | {"step": _short_sum(code) if len(code) < 50 else _sum_up([turn_step(c) for c in code])}
            )
            if len(out) >= 500 or len(code) > 1000:
                yield _batch(out, _PIECES)
                out = []
        if out:
            yield _batch(out, _PIECES)

    return run


_ROUTES = "conv_id long, piece long, number long, before int, after int, cost long, joint long, ending string"


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after every piece of a conversation; one run holds all its pieces' sums."""
    out = []
    for run in _runs(batches, FAR):
        steps = [_as_step(row["step"]) for row in run]
        cost, last = last_state(steps)
        states = crossings(steps, START, last)
        for k, (row, before, after) in enumerate(zip(run, [START, *states], states)):
            joint = int(k > 0 and run[k - 1]["last_role"] + row["first_role"] not in ("su", "ua", "au"))
            end = k == len(run) - 1
            out.append({"conv_id": row["conv_id"], "piece": row["piece"], "number": k, "before": before, "after": after, "cost": cost if end else 0, "joint": joint, "ending": _ENDING[last][1] if end else ""})
        if len(out) >= 1000:
            yield _batch(out, _ROUTES)
            out = []
    if out:
        yield _batch(out, _ROUTES)


def plan_repairs(turns: DataFrame, most: int = PIECE) -> DataFrame:
    """Pieces of conversations, of at most ``most`` turns, with the letters of their cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored, null roles
    and texts count as empty.  Turns are taken by ``turn``, nulls first, and those of the same number by
    role, the first letters of their text and its hash.  A turn without words is blank; one whose role and text stand earlier
    in the conversation is a duplicate; one that ends in none of ``.!?`` is cut off.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    slim = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.xxhash64(text).alias("key"), F.left(text, F.lit(32)).alias("start"), (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    repeated = slim.groupBy("conv_id", "role", "key").agg(F.min(order).alias("first"), F.max(order).alias("final")).where("first < final").drop("final")
    told = slim.join(repeated, ["conv_id", "role", "key"], "left").withColumn("later", F.coalesce(order > F.col("first"), F.lit(False))).drop("first")
    along = ["conv_id", "turn", "role", "start", "key"]
    placed = told.repartitionByRange(*along).sortWithinPartitions(*along).withColumn("row", F.monotonically_increasing_id())
    pieces = cut_lineage(turns.sparkSession, placed.select("conv_id", "turn", "role", "key", "blank", "truncated", "later", "row").mapInArrow(_pieces(most), _PIECES))
    sums = pieces.select("conv_id", "piece", "first_role", "last_role", "step").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    routes = sums.mapInArrow(_routes, _ROUTES)

    @F.udf("string", useArrow=True)
    def letters(codes: str, before: int, after: int) -> str:
        return (_short_letters if len(codes) < 50 else _letters)(codes, before, after)

    return pieces.join(routes, ["conv_id", "piece"]).withColumn("edits", F.concat(letters("codes", "before", "after"), "ending")).drop("step", "after", "piece", "first_role", "last_role", "ending")


_TURNS = "conv_id long, piece long, place int, edit string, role string, key long, own_role string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a repaired conversation has, without texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(start, 500).to_pylist():
                state, at = row["before"], 0
                for place, edit in enumerate(row["edits"]):
                    own, key = (None, None) if edit == "I" else (row["roles"][at], row["keys"][at])
                    at += edit != "I"
                    if edit == "D":
                        continue
                    state = SYSTEM if edit == "K" and own[:1] == "s" else _INSERTED[state]
                    role = own if edit == "K" else "user" if state == USER else "assistant"
                    out.append({"conv_id": row["conv_id"], "piece": row["number"], "place": place, "edit": edit, "role": role, "key": key, "own_role": own})
            yield _batch(out, _TURNS)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``piece``, ``place``, ``edit``, ``role`` and ``text``.

    A conversation's turns stand in the order of ``piece`` and ``place``.  Inserted turns have an empty text.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    match = ["conv_id", "own_role", "key"]
    texts = turns.select(F.col("conv_id").cast("long"), role.alias("own_role"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    kept = plan.select("conv_id", "number", "before", "edits", "roles", "keys").mapInArrow(_edited, _TURNS)
    # Copies of a turn are deleted but for the first, so one text for each key is enough.
    found = kept.where("edit <> 'I'").join(texts.repartition(*match).dropDuplicates(match), match)
    columns = ["conv_id", "piece", "place", "edit", "role", "text"]
    return found.select(columns).union(kept.where("edit = 'I'").withColumn("text", F.lit("")).select(columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the conversations' turns as they pass, one after another."""
    now, digest, ids, out = None, None, [], []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if digest is not None and conv_id == now:
                digest.update(b"\n" + line)
                continue
            if digest is not None:
                ids.append(now)
                out.append(digest.hexdigest())
            now, digest = conv_id, hashlib.sha256(line)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.string())], names=["conv_id", "repaired_sha256"])
        ids, out = [], []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names=["conv_id", "repaired_sha256"])


def summarise_repairs(turns: DataFrame, most: int = PIECE) -> DataFrame:
    """One row per conversation: gaps, faults, cost, edits and a digest of the repaired turns.

    ``gaps`` counts the missing numbers between the least and the largest ``turn``; ``illegal`` counts
    neighbours whose roles may not follow each other.  ``audit`` holds the letters of all edits.
    """
    plan = plan_repairs(turns, most)
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    edits = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "edits"))), lambda e: e["edits"]), "")
    report = plan.groupBy("conv_id").agg(*counts, F.sum(F.col("illegal") + F.col("joint")).alias("illegal"), F.sum("cost").alias("cost"), edits.alias("audit"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    ordered = repaired_turns(turns, plan).repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    digests = ordered.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    nothing = F.sha2(F.lit(""), 256)
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return gaps.join(report, "conv_id").join(digests, "conv_id", "left").select(*columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
