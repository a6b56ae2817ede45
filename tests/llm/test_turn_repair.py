"""Cheapest repairs against a plain table of all turns and states, on made-up conversations."""

import hashlib
import random

from alphaloom.llm import turn_repair


def plain_repair(rows):
    """Faults, cost, letters and repaired lines of one conversation, given as ordered (turn, role, text)."""
    blank = duplicate = truncated = 0
    seen, kinds = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        if not words:
            blank += 1
            kinds.append("gone")
        elif (role, text) in seen:
            duplicate += 1
            kinds.append("gone")
        elif words[-1] not in ".!?":
            truncated += 1
            kinds.append("cut")
        else:
            kinds.append("fine")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    far = (10**9, "~", ())
    rest = {s: {"": (0, "", ()), "a": (0, "", ())}.get(s, far) for s in follows}
    for at in range(len(rows), -1, -1):
        now = dict(rest) if at == len(rows) else dict.fromkeys(follows, far)
        if at < len(rows):
            _, role, text = rows[at]
            extra = kinds[at] == "cut"
            for s in follows:
                ways = [(rest[s][0] + 3, "D" + rest[s][1], rest[s][2])]
                if kinds[at] != "gone":
                    for new in follows[s]:
                        if new == role[:1]:
                            ways.append((rest[new][0] + extra, "K" + rest[new][1], (f"{role}:{text}", *rest[new][2])))
                        elif new != "s":
                            name = {"u": "user", "a": "assistant"}[new]
                            ways.append((rest[new][0] + 2 + extra, "R" + rest[new][1], (f"{name}:{text}", *rest[new][2])))
                now[s] = min(ways)
        for _ in range(4):
            for s in follows:
                new = "a" if s == "u" else "u"
                name = {"u": "user", "a": "assistant"}[new]
                now[s] = min(now[s], (now[new][0] + 2, "I" + now[new][1], (name + ":", *now[new][2])))
        rest = now
    cost, letters, lines = rest[""]
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def invented(seed, n, longest):
    """Made-up conversations with blank, repeated, cut off and misplaced turns."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(n):
        for turn in range(rng.randrange(1, longest)):
            text = rng.choice(["", " \n", "yes.", "no.", f"word {turn}.", f"what {turn}?", f"cut {turn}", f"so {turn}! "])
            rows.append((conv_id, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), text))
    return rows


def check(spark, rows, most=turn_repair.PIECE):
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.summarise_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), most).collect()}
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(row)
    assert found.keys() == by_id.keys()
    for conv_id, mine in by_id.items():
        # Turns of the same number have no order of their own; such conversations are held to their counts.
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        expected = plain_repair(mine)
        numbers = [r[0] for r in mine]
        if len(set(numbers)) == len(numbers):
            assert found[conv_id] == expected, (mine, found[conv_id], expected)
        else:
            assert found[conv_id][:3] == expected[:3]


def test_short_conversations(spark):
    check(spark, invented(1, 300, 12))


def test_long_conversation_in_pieces(spark):
    rng = random.Random(5)
    rows = [(1, t, rng.choice(["user", "assistant"]), rng.choice([f"a {t}.", f"b {t}", "again.", ""])) for t in range(900)]
    check(spark, rows + invented(2, 20, 30), 7)


def test_halves_agree_with_whole_table():
    rng = random.Random(3)
    for _ in range(500):
        rows = [(t, rng.choice(["user", "assistant", "system", "x"]), rng.choice(["", "yes.", f"{t}.", f"{t}"])) for t in range(rng.randrange(0, 9))]
        seen, codes = set(), ""
        for _, role, text in rows:
            code = role[0] if role[0] in "sua" else "x"
            codes += "-" if not text or (role, text) in seen else code if text.endswith(".") else code.upper()
            seen.add((role, text))
        steps = [turn_repair.turn_step(c) for c in codes]
        cost, last = turn_repair.last_state(steps)
        letters = turn_repair._letters(codes, turn_repair.START, last) + turn_repair._ENDING[last][1]
        assert (cost, letters) == plain_repair(rows)[5:7]


def test_no_conversations(spark):
    assert turn_repair.summarise_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert turn_repair.summarise_repairs(spark.createDataFrame([(7, None, None, None)], "conv_id long, turn long, role string, text string")).first()["audit"] == "D"
