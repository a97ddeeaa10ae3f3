import hashlib
import re

from starmart.llm.content_dedup import content_groups, without_copies
from tests.llm.texts import SCHEMA, documents


def expected(rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(norm(text), []).append((-len(text or ""), doc_id))
    return sorted(
        (r[0], min(groups[norm(r[1])])[1], len(groups[norm(r[1])]), hashlib.sha256(norm(r[1]).encode()).hexdigest())
        for r in rows
    )


def test_groups_equal_a_plain_grouping_for_any_range_size(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    for size in (2_000, 1 << 24):  # the small size spreads the largest group over ranges
        got = content_groups(docs, range_bytes=size).select(
            "row.doc_id", "keep_id", "group_size", "content_sha256", "kept"
        ).collect()
        assert sorted(tuple(r)[:4] for r in got) == expected(rows)
        kept = [r.content_sha256 for r in got if r.kept]
        assert len(kept) == len(set(kept)) == len({r[3] for r in expected(rows)})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "ab", "s", ""), (5, "a b", "s", ""), (None, "zz", "s", "")], SCHEMA)
    assert sorted(without_copies(docs).collect(), key=str) == [(5, "a b", "s", ""), (None, "zz", "s", "")]
    assert content_groups(docs.limit(0)).count() == 0
