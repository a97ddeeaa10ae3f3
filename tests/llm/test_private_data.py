import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import private_data
from starmart.llm.private_data import KINDS, described, find_candidates, find_formats, find_private_data, trusted_patterns, without_overlaps
from starmart.llm.queries import private_spans
from tests.llm.texts import SCHEMA


def plain(text):
    """The formats as plain patterns, each searched from the left."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    def luhn(d):
        return sum(sum(divmod(x * 2, 10)) if i % 2 else x for i, x in enumerate(reversed(d))) % 10 == 0
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(digits(m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([*"a_.@-+ (0159é", "4111 1111 1111 1111", "@b.c", "1.2.3.4", "+1 (555) 010-9999", "0" * 30])).map("".join))
def test_formats_equal_plain_patterns(text):
    assert find_formats(text) == plain(text)


def test_leading_zeros_do_not_change_an_address_part():
    for zeros in (2, 97, 120, 5000):
        address = f"{'0' * zeros}7.1.{'0' * zeros}255.9"
        assert find_formats(f"at {address}")[0] == ("ip", 3, 3 + len(address))
        assert all(kind != "ip" for kind, _, _ in find_formats(f"at 1.2.{'0' * zeros}256.4"))


def test_very_long_runs_take_linear_time():
    for part in ("7", "a", "a.", "1.", "+1 ", "4-"):
        find_formats(part * 200_000)


def test_counts_are_by_kind_whatever_the_order_in_the_text(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    texts = ["card 4111 1111 1111 1111", "+1 (555) 010-9999 or 10.0.0.1", "a@b.example, c@d.example, 10.0.0.2", None,
             "4111111111111111 then 4111111111111111 from 10.0.0.3 and 10.0.0.4 by x@y.example"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = private_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [
        (0, 0, 1, 0), (0, 1, 0, 1), (2, 1, 0, 0), (0, 0, 0, 0), (1, 2, 2, 0)]


def test_contexts_reveal_unseen_identifiers(spark):
    # Numbers, names and addresses here are made up for the test.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubcdfg") for _ in range(6))
    rows = []
    for i in range(40):
        rows.append((i, f"{word()} {word()} call me at +1 555 010 {1000 + i} today {word()} order {10**7 + i} {word()}", "", ""))
    rows.append((100, "please call me at 555-010-7777 today", "", ""))
    rows.append((101, f"{word()} order 55501077 {word()}", "", ""))
    rows += [(102, None, "", ""), (103, "", "", ""), (100, "please call me at 555-010-7777 today", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_private_data(docs)
    got = [(r.id, r.spans) for r in found.select("id", described(found["spans"]).alias("spans")).collect()]
    assert len(got) == len(rows)
    start = rows[40][1].index("555")
    assert [s for i, s in got if i == 100] == [f"phone:{start}:{start + 12}"] * 2
    assert all(s == "" for i, s in got if i in (101, 102, 103))
    assert all(s.count("phone") == 1 and "," not in s for i, s in got if i < 40)
    assert KINDS == ("email", "ip", "card", "phone")
    assert find_private_data(docs.limit(0)).count() == 0


def test_learnt_identifiers_are_found_everywhere(spark):
    # Numbers and texts here are made up for the test.
    rows = [(i, f"please call me at +1 555 010 {1000 + i} today", "", "") for i in range(40)]
    rows += [
        (100, "please call me at 555-010-7777 today", "", ""),
        (101, "555-010-7777", "", ""),
        (102, "his new number 555-010-7777 works", "", ""),
        (103, "555-010-8888", "", ""),
        (104, "please call me at 0049 170 1234567 today", "", ""),
    ]
    found = find_private_data(spark.createDataFrame(rows, SCHEMA))
    got = {r.id: r.spans for r in found.select("id", described(found["spans"]).alias("spans")).collect()}
    assert [got[i] for i in range(100, 105)] == ["phone:18:30", "phone:0:12", "phone:15:27", "", "phone:18:34"]


def test_strings_of_several_kinds_are_resolved_by_support():
    # The number is made up for the test.
    kinds = {KINDS[c["kind"]] for c in find_candidates("call 0049 170 1234567 now")}
    assert kinds == {"card", "phone"}
    span = lambda kind, start, end, support: {"kind": kind, "start": start, "end": end, "support": support}
    a, b, c, d = span(2, 5, 20, 6), span(3, 5, 20, 9), span(3, 20, 30, 5), span(2, 0, 6, 7)
    assert without_overlaps([a, b, c, d]) == [b, c]


def test_long_chains_of_contexts_are_followed(spark):
    # Each pattern shares nine of its ten strings with the one before; only the first has known ones alone.
    edges = [(f"p{p}", 3, f"v{v}", v < 10) for p in range(9) for v in range(p, p + 10)]
    trusted = trusted_patterns(spark.createDataFrame(edges, "pattern string, kind int, value string, known boolean"))
    assert {r.pattern for r in trusted.collect()} == {f"p{p}" for p in range(9)}


def test_known_spans_block_what_they_overlap():
    rng = random.Random(6)
    for _ in range(300):
        spans = [(s, s + rng.randrange(1, 9)) for s in (rng.randrange(60) for _ in range(rng.randrange(6)))]
        starts, ends = private_data.merged(spans)
        covered = {i for s, e in spans for i in range(s, e)}
        assert covered == {i for s, e in zip(starts, ends) for i in range(s, e)}
        assert all(e < s for e, s in zip(ends, starts[1:]))


def test_long_text_of_many_numbers_takes_linear_time():
    def seconds(n):
        text = " ".join(f"call +49 170 {i:07} or 0170 {i:07}" for i in range(n))
        start = time.process_time()
        assert len(private_data.find_candidates(text)) >= n
        return time.process_time() - start
    seconds(500)
    assert seconds(16_000) < 20 * seconds(2_000)
