"""The CSV-line parser agrees with Python's csv module and sorts bad lines by reason."""

from __future__ import annotations

import csv
import re

from starmart.sources.csv_lines import bad_rows, good_rows, parse_lines

from .conftest import data_root

DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def expected(lines):
    good, bad = {}, {}
    for file_name, line_no, line in lines:
        text = line[1:] if line.startswith("\ufeff") else line
        text = text[:-1] if text.endswith("\r") else text
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 11:
            bad[(file_name, line_no)] = "field_count"
            continue
        numbers_ok = INTEGER.match(fields[0]) and all(
            f in ("", "N/A") or DECIMAL.match(f) for f in [fields[3]] + fields[6:])
        if not numbers_ok:
            bad[(file_name, line_no)] = "bad_number"
            continue
        good[(file_name, line_no)] = [None if f in ("", "N/A") else f for f in fields]
    return good, bad


def check(spark, df):
    lines = [(r.file_name, r.line_no, r.line) for r in df.collect()]
    good, bad = expected(lines)
    parsed = parse_lines(df).persist()
    got_good = {(r.file_name, r.line_no): r for r in good_rows(parsed).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in bad_rows(parsed).collect()}
    assert got_bad == bad
    assert set(got_good) == set(good)
    for key, fields in good.items():
        row = got_good[key]
        assert row.Rank == int(fields[0])
        assert [row.Name, row.Platform, row.Genre, row.Publisher] == [fields[1], fields[2], fields[4], fields[5]]
        numbers = [row.Year, row.NA_Sales, row.EU_Sales, row.JP_Sales, row.Other_Sales, row.Global_Sales]
        assert numbers == [None if f is None else float(f) for f in [fields[3]] + fields[6:]]


def test_sample_lines_match_python_csv(spark):
    df = spark.read.parquet(f"{data_root('sf0.01')}/sales_csv_lines.parquet")
    check(spark, df)


def test_odd_lines(spark):
    # Made-up export lines covering quoting, markers and malformed shapes.
    lines = [
        ("f.csv", 1, "\ufeffrank,name,platform,year,genre,publisher,na_sales,eu_sales,jp_sales,other_sales,global_sales"),
        ("f.csv", 2, '1,"Beta, Jr.",GB,1989,Puzzle,Bolt,1.00,0.50,1.25,0.25,3.00\r'),
        ("f.csv", 3, '2,"The ""Lost"" One",PS2,N/A,Action,N/A,1,,0.5,0,1.5'),
        ("f.csv", 4, "3,Short,PS2,2001,Action"),
        ("f.csv", 5, "4,Bad,PS2,2004x,Action,Acme,1,1,1,1,4"),
        ("f.csv", 6, "5,Bad,PS2,2004,Action,Acme,0.52M,1,1,1,4"),
        ("f.csv", 7, ""),
        ("f.csv", 8, "\r"),
        ("f.csv", 9, "x6,Bad rank,PS2,2004,Action,Acme,1,1,1,1,4"),
        ("f.csv", 10, " 7 , spaced ,PS2,2004,Action,Acme,1,1,1,1,4"),
        ("f.csv", 11, "8,Trail,PS2,2004,Action,Acme,1,1,1,1,4,"),
        ("g.csv", 1, "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"),
        ("g.csv", 2, "9,Kōdo 夜明け ™,Wii,2007.0,Sports,Acme ,.5,1.,0,0,1.5"),
    ]
    df = spark.createDataFrame([(f, n, t, None) for f, n, t in lines],
                               "file_name string, line_no long, line string, landed_at timestamp")
    check(spark, df)


def test_very_long_fields_and_lines(spark):
    tail = ",Wii,2006,Sports,Nintendo,1,2,3,4,10"
    made_up = ["a" * 100_000, '""' * 50_000, "plain"]
    rows = [("f", i + 2, f'{i + 1},"{name}"{tail}', None) for i, name in enumerate(made_up)]
    rows.append(("f", 9, "," * 50_000, None))
    parsed = parse_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp"))
    assert {r.Rank: r.Name for r in good_rows(parsed).collect()} == {1: "a" * 100_000, 2: '"' * 50_000, 3: "plain"}
    assert [(r.line_no, r.reason) for r in bad_rows(parsed).collect()] == [(9, "field_count")]


def test_numbers_end_where_their_text_ends(spark):
    # $ would also match before a final line separator, next line or carriage return.
    for ending in (" ", "\u0085", "\r\r"):
        line = "1,A,Wii,2006,Sports,Acme,1,1,1,1,4.5" + ending
        lines = spark.createDataFrame([("f", 2, line, None)], "file_name string, line_no long, line string, landed_at timestamp")
        assert [r.reason for r in parse_lines(lines).collect()] == ["bad_number"]
