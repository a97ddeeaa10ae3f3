"""Repairs damaged conversations with the cheapest set of edits.

A sound conversation has an optional system turn and then pairs of a user's turn and an
assistant's. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are found by depth-first branch and bound: an explicit stack,
lower bounds for what the rest of the conversation costs, the best complete repair so far,
and, for each place and last role, the best way there, which rules out worse ones.

Spark finds the faults of turns and keeps the texts; the search sees one byte for the role
and one for the fault of each turn.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.runs import SPACES

SPACE = "[" + "".join(f"\\x{b:02X}" for b in SPACES) + "]"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Roles that a turn can be given.
_ROLES = {"u": "user", "a": "assistant"}
#: Role initials that may follow each one; a conversation may end after "" and "a".
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NEVER = float("inf")


@lru_cache(maxsize=None)
def _choices(last: str, role: str, fault: str) -> tuple[tuple[str, int, str, bool], ...]:
    """Edits possible at a turn: letter, cost, last role initial after it, whether the turn is used up."""
    choices = [("D", DELETE_COST, last, True)]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for following in _NEXT[last]:
        if following in _ROLES:
            choices.append(("I", INSERT_COST, following, False))
        if fault in (BLANK, DUPLICATE):
            continue
        if following == role:
            choices.append(("K", extra, following, True))
        elif following in _ROLES:
            choices.append(("R", extra + RELABEL_COST, following, True))
    return tuple(choices)


@lru_cache(maxsize=None)
def _insertions(last: str) -> tuple[tuple[str, int, str, bool], ...]:
    return tuple(("I", INSERT_COST, following, False) for following in _NEXT[last] if following in _ROLES)


def _bounds(roles: str, faults: str) -> list[dict[str, float]]:
    """For each place and last role initial, the least that the rest of the conversation costs."""
    after = {"": 0, "a": 0, "u": INSERT_COST, "s": 2 * INSERT_COST}
    bounds = [after]
    for role, fault in zip(reversed(roles), reversed(faults)):
        here = {
            last: min((cost + after[then] for _, cost, then, used in _choices(last, role, fault) if used), default=_NEVER)
            for last in _NEXT
        }
        # At most two turns are inserted in a row: a third would lead back to an earlier role.
        for _ in range(2):
            for last in _NEXT:
                here[last] = min(here[last], *(cost + here[then] for _, cost, then, _ in _insertions(last)))
        bounds.append(here)
        after = here
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in ASCII order.

    ``roles`` has the role initial and ``faults`` the fault of each turn. Letters are K
    (keep), R (relabel), D (delete) and I (insert).
    """
    bounds = _bounds(roles, faults)
    best_cost, best = _NEVER, ""
    least_cost: dict[tuple[int, str], float] = {}
    path: list[str] = []
    # Turns used up, last role initial, cost, number of edits before this one, its letter.
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        # Edits are tried by their bound and then by letter. Whatever comes later at the same
        # cost, complete or at the same place, therefore comes later in ASCII order too.
        if cost + bounds[at][last] >= best_cost or cost >= least_cost.get((at, last), _NEVER):
            continue
        least_cost[at, last] = cost
        path[depth:] = letter
        if at == len(roles) and bounds[at][last] == 0:
            best_cost, best = cost, "".join(path)
            continue
        choices = _choices(last, roles[at], faults[at]) if at < len(roles) else _insertions(last)
        ranked = sorted((cost + price + bounds[at + used][then], edit, at + used, then, cost + price)
                        for edit, price, then, used in choices)
        stack += [(place, then, price, len(path), edit) for _, edit, place, then, price in reversed(ranked)]
    return int(best_cost), best


def _applied(roles: str, edits: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the repaired conversation its old place (-1: inserted) and its new role, if any."""
    places, relabelled = [], []
    at, last = 0, ""
    for edit in edits:
        if edit != "D":
            last = roles[at] if edit == "K" else "a" if last == "u" else "u"
            places.append(-1 if edit == "I" else at)
            relabelled.append(None if edit == "K" else _ROLES[last])
        at += edit != "I"
    return places, relabelled


_REPAIR = (
    T.StructType().add("cost", T.LongType()).add("edits", T.StringType()).add("illegal", T.LongType())
    .add("places", T.ArrayType(T.IntegerType())).add("relabelled", T.ArrayType(T.StringType()))
)


@F.pandas_udf(_REPAIR)
def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    rows = []
    for initials, faulty in zip(roles, faults):
        cost, edits = cheapest_edits(initials, faulty)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        rows.append((cost, edits, illegal, *_applied(initials, edits)))
    return pd.DataFrame(rows, columns=_REPAIR.names)


def repair(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    A turn has one fault at most: ``blank`` (no character but white space), ``duplicate``
    (role and text seen earlier in the conversation) or ``truncated`` (doesn't end in one of
    ``.!?``). Keeping a turn is free, relabelling costs 1, deleting 2, inserting an empty turn
    5; blank and duplicate turns must go, and each truncated one that stays costs 5.

    Returns ``id``, ``gaps`` (turn numbers missing between the first and the last), counts of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose roles may not
    follow each other), ``cost``, ``edits`` (a letter each: K, R, D, I) and ``turns``, an array
    of ``role`` and ``text``. A conversation is a row of the result, so it must fit one.

    Turns without number come first; equal numbers are ordered by role and text. Null roles
    and texts count as empty, and a role without initial can't be kept. Rows with a null id
    form one conversation. Repeated rows are duplicates. An empty table gives an empty result.
    Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    repeat = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(~F.col("text").rlike(SPACE.replace("[", "[^")), BLANK)
        .when(F.col("repeat") > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "repeat", "fault")))
    gathered = rows.withColumn("repeat", repeat).withColumn("fault", fault).groupBy("id").agg(ordered.alias("old"))

    initial = lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")
    coded = gathered.select(
        "id", "old",
        F.array_join(F.transform("old", initial), "").alias("roles"),
        F.array_join(F.transform("old", lambda t: t["fault"]), "").alias("faults"),
        F.filter(F.transform("old", lambda t: t["turn"]), lambda n: n.isNotNull()).alias("numbers"),
    ).withColumn("repair", _repairs("roles", "faults"))
    count = lambda code: F.length(F.regexp_replace("faults", f"[^{code}]", "")).cast("long")
    gaps = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))
    old = lambda place: F.get(F.col("old"), place)
    new = F.transform("repair.places", lambda place, i: F.struct(
        F.coalesce(F.get(F.col("repair.relabelled"), i), old(place)["role"]).alias("role"),
        F.coalesce(old(place)["text"], F.lit("")).alias("text"),
    ))
    return coded.select(
        "id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        "repair.illegal", "repair.cost", "repair.edits", new.alias("turns"),
    )
