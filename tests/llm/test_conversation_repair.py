import itertools
import random
import re
from functools import lru_cache

from starmart.llm.conversation_repair import cheapest_edits, repair

SCHEMA = "conv_id long, turn long, role string, text string, cost long, turns string"


def every_repair(roles, faults):
    """All edits that lead to a sound conversation, with at most two insertions in a row."""
    out = []

    def extend(at, made, cost, edits):
        for inserted in ("", "u", "a", "ua", "au"):
            now = made + inserted
            price, letters = cost + 5 * len(inserted), edits + "I" * len(inserted)
            if at == len(roles):
                if re.fullmatch(r"(s?(ua)+)?", now):
                    out.append((price, letters))
                continue
            extend(at + 1, now, price + 2, letters + "D")
            if faults[at] in "bd":
                continue
            extra = 5 if faults[at] == "t" else 0
            extend(at + 1, now + roles[at], price + extra, letters + "K")
            for role in "ua":
                if role != roles[at]:
                    extend(at + 1, now + role, price + extra + 1, letters + "R")

    extend(0, "", 0, "")
    return out


def test_edits_are_the_cheapest_of_all():
    for n in range(4):
        for roles in itertools.product("sua ", repeat=n):
            for faults in itertools.product(".dt", repeat=n):
                roles_, faults_ = "".join(roles), "".join(faults)
                if hash_of(roles_ + faults_) % (1 if n < 3 else 12) == 0:
                    assert cheapest_edits(roles_, faults_) == min(every_repair(roles_, faults_)), (roles_, faults_)


def hash_of(text):
    return sum(ord(c) * 31**i for i, c in enumerate(text))


def by_table(roles, faults):
    """The same answer by filling in a table of the best (cost, edits) for each place and last role."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "")] if at == len(roles) and last in ("", "a") else []
        options = [("I", 5, f, at, inserted + 1) for f in follow[last] if f != "s" and inserted < 2]
        if at < len(roles):
            options.append(("D", 2, last, at + 1, 0))
            for f in follow[last] if faults[at] in ".t" else "":
                if f == roles[at] or f != "s":
                    options.append(("K" if f == roles[at] else "R", (f != roles[at]) + 5 * (faults[at] == "t"), f, at + 1, 0))
        for letter, cost, then, place, more in options:
            rest = best(place, then, more)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


def test_long_conversations():
    rng = random.Random(5)
    for n in (5, 30, 200):
        for _ in range(40):
            roles = "".join(rng.choice("uuaaas ") for _ in range(n))
            faults = "".join(rng.choice("....bdt") for _ in range(n))
            assert cheapest_edits(roles, faults) == by_table(roles, faults)
    cost, edits = cheapest_edits("ua" * 50_000 + "u", "." * 100_001)
    assert cost == 2 and len(edits) == 100_001


def test_repaired_turns(spark):
    # Made-up turns: a repeated row, a cut answer, a blank text, unknown roles, nulls and gaps.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 5, "assistant", "Hello.\n"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 2, "user", "and th"), (2, 3, "assistant", "Three."),
        (3, None, None, None), (3, None, "user", " \t"),
        (4, 7, "tool", "Question?"), (4, 8, "", "Answer."),
        (None, 2, "assistant", "B."), (None, 1, "user", "A."),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r["id"]: r for r in repair(turns).collect()}
    numbers = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["edits"])
    said = lambda r: [tuple(t) for t in r["turns"]]
    assert numbers(got[1]) == (3, 0, 1, 0, 1, 2, "KKDK")
    assert said(got[1]) == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.\n")]
    assert numbers(got[2]) == (0, 0, 0, 1, 2, 4, "DKDK")
    assert said(got[2]) == [("user", "Two."), ("assistant", "Three.")]
    assert numbers(got[3]) == (0, 2, 0, 0, 1, 4, "DD") and said(got[3]) == []
    assert numbers(got[4]) == (0, 0, 0, 0, 1, 2, "RR")
    assert said(got[4]) == [("user", "Question?"), ("assistant", "Answer.")]
    assert said(got[None]) == [("user", "A."), ("assistant", "B.")]
    assert repair(turns.limit(0)).count() == 0
