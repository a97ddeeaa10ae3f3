"""Personal data in texts, found by formats and by contexts learnt from them.

Email addresses, IP addresses, payment cards and phone numbers in their usual formats
are found first. They seed the search for others: words around known identifiers form
patterns, patterns that surround hardly anything but identifiers of one kind are
trusted, and trusted patterns make the identifier-like strings in them known wherever
they stand, which in turn support further patterns. Spark scores this graph of patterns
and strings until no further pattern is trusted.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import reuse

KINDS = ("email", "ip", "card", "phone")
#: A trusted pattern surrounds at least so many different known identifiers, ...
SUPPORT = 5
#: ... which are at least this share of all identifier-like strings it surrounds.
CONFIDENCE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Strings that may be identifiers in a less usual format.
_LOOSE = {
    "email": re.compile(r"(?<![^\s<(:,;])[^\s@<>(),;:]+(?:@|\(at\)|\[at\])[^\s@<>(),;:]*[^\s@<>(),;:.]"),
    "ip": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]*:[0-9A-Fa-f]{1,4}|[0-9]+(?:\.[0-9]+){3})(?![\w:])"),
    "card": re.compile(r"(?<![\w+-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![\w-])"),
}
_NEXT_WORD, _WORDS_BEFORE = re.compile(r"\s*(\S+)"), 80


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of a run of local characters, @ and a dotted domain."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", max(at + 1, free))
    return spans


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of identifiers in their usual formats."""
    found = [("email", *s) for s in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if len(m[0]) < 40 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 8 <= len(_digits(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the word on either side; digits do not distinguish words."""
    plain = lambda w: _DIGIT.sub("0", w.lower())
    before = [plain(w) for w in text[max(0, start - _WORDS_BEFORE) : start].split()[-2:]]
    after = _NEXT_WORD.match(text[end : end + _WORDS_BEFORE])
    if not before:
        return []
    patterns = [f"{before[-1]} _ {plain(after[1])}"] if after else []
    return patterns + [" ".join(before) + " _"] if len(before) == 2 else patterns


def merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover together, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_candidates(text: str) -> list[dict]:
    """Identifiers in usual formats, and strings that may be others, with their patterns.

    A string that may be of several kinds is given for each.
    """
    known = find_formats(text)
    out = [(kind, start, end, True) for kind, start, end in known]
    if "@" in text or "(at)" in text or "[at]" in text or _DIGIT.search(text):
        starts, ends = merged([(s, e) for _, s, e in known])
        for kind, form in _LOOSE.items():
            if kind == "email" and "@" not in text and "at" not in text:
                continue
            for m in form.finditer(text):
                start, end = m.span()
                at = bisect_right(ends, start)
                if at == len(ends) or starts[at] >= end:
                    out.append((kind, start, end, False))
    return [
        {"kind": KINDS.index(k), "start": s, "end": e, "known": known, "value": text[s:e].lower(), "patterns": _patterns(text, s, e)}
        for k, s, e, known in out
    ]


_FOUND = "array<struct<kind:int,start:long,end:long,known:boolean,value:string,patterns:array<string>>>"
_ARROW = pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()),
    ("value", pa.string()), ("patterns", pa.list_(pa.string())),
]))


def _candidates(text: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def candidates(texts: pa.Array) -> pa.Array:
        return pa.array([find_candidates(t.as_py() or "") for t in texts], _ARROW)

    return candidates(text)


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns (``pattern``, ``kind``, ``support``) around hardly anything but identifiers of the kind.

    ``edges`` has ``pattern``, ``kind``, ``value`` and ``known`` once for each pattern and
    identifier-like string in it. Strings in trusted patterns count as known in the next
    round; a pattern once trusted stays so, and the search ends when none is added.
    """
    known, n_trusted = edges, 0
    while True:
        scores = known.groupBy("pattern", "kind").agg(F.count_if("known").alias("support"), F.count("*").alias("size"))
        trusted = reuse(
            scores.where((F.col("support") >= SUPPORT) & (F.col("support") >= CONFIDENCE * F.col("size")))
            .select("pattern", "kind", "support")
        )
        before, n_trusted = n_trusted, trusted.count()
        if n_trusted == before:
            return trusted
        known = edges.join(learnt_values(edges, trusted), ["kind", "value"], "left").select(
            "pattern", "kind", "value", (F.col("known") | F.col("support").isNotNull()).alias("known")
        )


def learnt_values(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Strings (``kind``, ``value``) in trusted patterns, with the ``support`` of the best one."""
    return edges.join(trusted, ["pattern", "kind"]).groupBy("kind", "value").agg(F.max("support").alias("support"))


def without_overlaps(spans: list[dict]) -> list[dict]:
    """Of overlapping spans the best supported one, then the longest."""
    starts, kept = [], []
    for s in sorted(spans, key=lambda s: (-s["support"], s["start"] - s["end"], s["start"], s["kind"])):
        at = bisect_left(starts, s["end"])
        if not at or kept[at - 1]["end"] <= s["start"]:
            starts.insert(at, s["start"])
            kept.insert(at, s)
    return kept


_SPANS = "array<struct<kind:int,start:long,end:long,known:boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())]))


def _apart(spans: Column) -> Column:
    @F.arrow_udf(_SPANS)
    def apart(rows: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": s["kind"], "start": s["start"], "end": s["end"], "known": False} for s in without_overlaps(r)]
             for r in rows.to_pylist()],
            _SPANS_ARROW,
        )

    return apart(spans)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All identifiers found in each text.

    Returns one row per input row: ``id`` and ``spans``, an array of ``kind`` (number in
    KINDS), ``start``, ``end`` (code points, end exclusive) and ``known`` (found by
    format, not by context), in this order. A null text is empty. Repeated rows are
    reported each. An empty table gives an empty result.
    """
    # The row number is written with the candidates, so it stays the same for all readers.
    rows = reuse(docs.select(
        F.monotonically_increasing_id().alias("place"), F.col(id_col).alias("id"), _candidates(F.col(text_col)).alias("found")
    ))
    each = rows.select("place", F.explode("found").alias("f")).select("place", "f.*")
    edges = reuse(
        each.select("kind", "known", "value", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "kind", "value").agg(F.max("known").alias("known"))
    )
    values = learnt_values(edges, trusted_patterns(edges))
    learnt = (
        each.where("not known").join(values, ["kind", "value"])
        .groupBy("place").agg(F.collect_list(F.struct("kind", "start", "end", "support")).alias("learnt"))
        .select("place", _apart(F.col("learnt")).alias("learnt"))
    )
    span = lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"), f["known"].alias("known"))
    by_format = F.transform(F.filter("found", lambda f: f["known"]), span)
    return rows.join(learnt, "place", "left").select(
        "id", F.array_sort(F.when(F.col("learnt").isNull(), by_format).otherwise(F.concat(by_format, "learnt"))).alias("spans")
    )


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of the kind."""
    number = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
