"""Choosing documents so that sources reach target weights in a training mix.

Documents may belong to several sources at once. They are totalled by membership
pattern, a min-cost flow sends each pattern's words to the quotas of its sources
(taking a document again costs more each time), and seeded hashes then choose the
documents that fill each pattern's share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.cuts import weighted_cuts
from starmart.session import reuse

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: Sequence[int],
    weights: Sequence[float] = WEIGHT_CYCLE,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> list[float]:
    """Words wanted of each source: a weighted part of ``share`` of all words.

    Weights repeat in the order of the sources. No target exceeds ``max_repeats``
    times its source; what a source cannot take is shared again by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    total = share * sum(sizes)
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_sources)
        scale = left / sum(weight[i] for i in open_sources)
        full = {i for i in open_sources if weight[i] * scale > max_repeats * sizes[i]}
        for i in open_sources:
            targets[i] = float(max_repeats * sizes[i]) if i in full else weight[i] * scale
        if not full:
            break
        open_sources -= full
    return targets


def route(
    patterns: Sequence[tuple[Sequence[int], int]], targets: Sequence[float], max_repeats: int = MAX_REPEATS
) -> list[int]:
    """Words to take of each pattern, by min-cost flow.

    ``patterns`` lists (source numbers, words). Each pass over a pattern's words is
    an arc of its own whose cost is the number of passes before it, so costs are
    convex and repeats spread before they pile up. Each found path is a cheapest
    one, hence the flow is one of least cost among those that fill most quotas.
    """
    start, end = 0, 1
    node = lambda p: 2 + p
    sink = lambda s: 2 + len(patterns) + s
    arcs: list[list[int]] = []  # to, room, cost; arc i ^ 1 is its reverse
    leaving: list[list[int]] = [[] for _ in range(2 + len(patterns) + len(targets))]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(arcs))
            arcs.append([y, r, c])

    passes = {}
    for p, (members, words) in enumerate(patterns):
        passes[p] = range(len(arcs), len(arcs) + 2 * max_repeats, 2)
        for k in range(max_repeats):
            connect(start, node(p), words, k)
        for s in members:
            connect(node(p), sink(s), max_repeats * words, 0)
    for s, target in enumerate(targets):
        connect(sink(s), end, round(target), 0)

    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for i in leaving[x]:
                y, room, c = arcs[i]
                if room > 0 and cost[x] + c < cost.get(y, 1 << 60):
                    cost[y], via[y] = cost[x] + c, i
                    queue.append(y)
        if end not in cost:
            break
        path, y = [], end
        while y != start:
            path.append(via[y])
            y = arcs[via[y] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return [sum(arcs[i ^ 1][1] for i in passes[p]) for p in range(len(patterns))]


def mix(
    docs: DataFrame,
    sources: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHT_CYCLE,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    ``sources`` is an array column with the sources a document belongs to; null
    names a source of its own, which comes last. Returns one row per document:
    ``row`` (all input columns), ``size`` in words, ``copies`` (0 to
    ``max_repeats``), and arrays ``source_sizes`` and ``targets`` in the order of its
    distinct sources. Documents without words follow the same draw and add nothing.
    The draw hashes the id, the text and the seed, so reruns agree and rows repeated
    exactly are taken alike. An empty table gives an empty result.

    Only totals by membership pattern reach the driver.
    """
    members = F.array_sort(F.array_distinct(sources))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) / F.lit(2.0**53)
    sized = docs.select(members.alias("members"), word_count(F.col(text_col)).alias("weight"), drawn.alias("key"))
    pattern_key = lambda c: F.coalesce(F.to_json(F.struct(c.alias("m")), {"ignoreNullFields": "false"}), F.lit(""))
    narrow = reuse(sized.select(pattern_key(F.col("members")).alias("grp"), "members", "weight", "key"))

    totals = narrow.groupBy("grp", "members").agg(F.sum("weight").alias("words")).collect()
    names = sorted({m for r in totals for m in r.members or []}, key=lambda m: (m is None, m or ""))
    number = {m: i for i, m in enumerate(names)}
    sizes = [0] * len(names)
    for r in totals:
        for m in r.members or []:
            sizes[number[m]] += r.words
    targets = source_targets(sizes, weights, share, max_repeats)
    flow = route([([number[m] for m in r.members or []], r.words) for r in totals], targets, max_repeats)

    spark = docs.sparkSession
    plan = []
    for r, words in zip(totals, flow):
        passes = min(max_repeats, words // r.words) if r.words else 0
        plan.append((
            r.grp, passes, float(words - passes * r.words),
            [sizes[number[m]] for m in r.members or []], [targets[number[m]] for m in r.members or []],
        ))
    plan = spark.createDataFrame(
        plan, "grp string, passes long, amount double, source_sizes array<long>, targets array<double>"
    )
    cuts = weighted_cuts(narrow.select("grp", "key", "weight"), plan.where("amount > 0").select("grp", "amount"))
    decided = reuse(plan.join(cuts, "grp", "left"))
    more = F.when(F.col("key") <= F.coalesce(F.col("cut"), F.lit(-1.0)), 1).otherwise(0)
    return (
        docs.select(F.struct("*").alias("row"), word_count(F.col(text_col)).alias("size"), drawn.alias("key"),
                    pattern_key(members).alias("grp"))
        .join(F.broadcast(decided), "grp")
        .select("row", "size", (F.col("passes") + more).cast("int").alias("copies"), "source_sizes", "targets")
    )


def mixed(docs: DataFrame, sources: Column, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it."""
    taken = mix(docs, sources, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
