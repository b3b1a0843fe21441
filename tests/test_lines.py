"""Line splitting, number rules and the outcome of hand-built edge lines."""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from fleetseg.functions.csv_text import csv_fields
from fleetseg.functions.numbers import parse_integer, parse_number, parse_year
from fleetseg.operators.lines import assess_lines, repair_ragged
from fleetseg.plans.line_jobs import STORED_COLUMNS
from fleetseg.sources.tables import read_table
from tests.conftest import data_folder

# The sample record of the vehicle layout and edge lines, made up for these tests.
SAMPLE = ("DataPartB_july2000.csv,2000,BMW,3 Series E36,316i Compact,3,,A4,Automatic,1895,Petrol,"
          "12,7.1,8.9,23.5,39.8,31.7,72,213,131,1058,63,,,,671,")
EDGE = {
    "r01": "r01,2005,Alder,m,plain,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r02": "r02,2001,Alder,m,half-distance cost,3,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,250,,",
    "r03": "r03,2002,Birch,m,both costs,3,,M5,Manual,2000,Diesel,10,5,8,30,50,40,70,200,,2,3,,,999,800,",
    "r04": "r04,2005,Birch,m,no cost,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,,",
    "r05": "r05,2012,Cedar,m,electric,5,A,,,,Electricity,,,,,,,68,0,,,,,,,300,",
    "r06": "r06,2012,Cedar,m,hybrid,5,A,A1,Automatic,1000,Electricity/Petrol,10,5,8,30,50,40,70,50,,2,3,,,,1000,",
    "r07": "r07,2005,Cedar,m,blank fuel,4,,M5,Manual,1000,,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r08": 'r08,2005,Alder,m,"Estate, 17"" wheels",4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,',
    "r09": "r09,2005,Birch,m,blank factor,4,,M5,Manual,1000,Petrol,,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r10": "r10,2005,Birch,m,text factor,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,n/a,200,,2,3,,,,1000,",
    "r11": "r11,2005,Cedar,m,zero cost,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,250,0,",
    "r12": "r12,2000,Alder,m,roman standard,III,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r13": "r13,2005,Alder,m,blank capacity,4,,M5,Manual,,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r14": "r14,2005,Birch,m,zero capacity,4,,M5,Manual,0,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r15": "r15,2005,Birch,m,bad unused cost,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,n/a,1000,",
    "r16": "r16,2005,Cedar,m,nan factor,4,,M5,Manual,1000,Petrol,nan,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r17": "r17,2005,Cedar,m,Estate, unquoted,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r18": "r18,2005,Cedar,m,short row",
    "r19": "r19,2005,Cedar,m,padded,  4 ,,M5,Manual, 1000.0 ,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1e3,",
    "r20": "r20,2005,Cedar,m,decimal standard,4.0,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
    "r21": "r21,2005,Cedar,m,infinite cost,4,,M5,Manual,1000,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,inf,",
    "r22": "r22,2005,Cedar,m,capacity with unit,4,,M5,Manual,1.6L,Petrol,10,5,8,30,50,40,70,200,,2,3,,,,1000,",
}
PRODUCT = 10 * 5 * 8 * 30 * 50 * 40 * 70 * 200  # the eight factors of the edge lines


def _assess(spark, lines):
    df = spark.createDataFrame([(i, "f.csv", i, line) for i, line in enumerate(lines)],
                               "line_id BIGINT, source_file STRING, line_no INT, line STRING")
    rows = assess_lines(df).orderBy("line_id").collect()
    return {lines[r.line_id]: r for r in rows}


def test_sample_record_point(spark):
    row = _assess(spark, [SAMPLE])[SAMPLE]
    assert row.outcome == "valid" and row.fuel_cost == 671.0
    assert (row.standard, row.score) == (3.0, 122085814149.02693)


def test_edge_lines(spark):
    got = {key: _assess(spark, list(EDGE.values()))[line] for key, line in EDGE.items()}
    point = {k: (r.standard, r.score) for k, r in got.items()}
    assert point["r01"] == (4.0, PRODUCT * 1000 / 1000)
    assert got["r02"].fuel_cost == 500.0 and point["r02"] == (3.0, PRODUCT * 500 / 1000)
    assert got["r03"].fuel_cost == 800.0 and point["r03"] == (3.0, PRODUCT * 800 / 2000)
    assert got["r04"].outcome == "dropped" and got["r05"].outcome == "dropped"
    assert point["r06"] == (5.0, 10 * 5 * 8 * 30 * 50 * 40 * 70 * 50 * 1000 / 1000)
    assert point["r07"] == point["r08"] == point["r01"]
    for key in ("r09", "r10"):
        assert got[key].outcome == "valid" and got[key].is_fallback and point[key] == (0.0, 0.0)
    assert point["r11"] == (4.0, 0.0) and not got["r11"].is_fallback
    reasons = {k: r.reject_reason for k, r in got.items()}
    assert reasons["r12"] == "standard" and reasons["r20"] == "standard"
    assert reasons["r13"] == reasons["r14"] == reasons["r22"] == "capacity"
    assert reasons["r15"] == "cost"
    assert reasons["r16"] == reasons["r21"] == "not_finite"
    assert reasons["r17"] == reasons["r18"] == "width"
    assert got["r19"].outcome == "valid" and point["r19"] == point["r01"]


def test_repair_removes_field_after_description(spark):
    df = spark.createDataFrame([(0, EDGE["r17"]), (1, EDGE["r01"]), (2, "")], "line_id BIGINT, line STRING")
    rows = {r.line_id: r for r in repair_ragged(df).collect()}
    # The sixth field (" unquoted") goes together with the comma before it.
    assert rows[0].repaired and rows[0].line == EDGE["r17"].replace("Estate, unquoted,", "Estate,")
    assert not rows[1].repaired and rows[1].line == EDGE["r01"]
    assert not rows[2].repaired and rows[2].line == ""
    fixed = _assess(spark, [rows[0].line])[rows[0].line]
    assert fixed.n_fields == 27


def _python_fields(line: str):
    """Fields by Python's csv module, with empty fields as None and one None for an empty line."""
    fields = next(csv.reader([line]), [])
    return [f if f != "" else None for f in fields] or [None]


ODD_LINES = [
    'a,"b,c",d', ",a", "", "a,", '"ab""cd"e,f', '"unclosed,x', 'x"y,z', '""', '""""', '"a""', ' "a" ,b',
    "Lumière,Città,Straße", '"","",""', ",,,", '"x"",y"', "\t,x ",
]


def test_split_matches_python_csv_on_odd_lines(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(ODD_LINES)], "i INT, line STRING")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(ODD_LINES):
        if line.endswith('"a""') or line.startswith('"unclosed'):
            continue  # Python's reader joins an unclosed quote with the next line; checked below
        assert got[i] == _python_fields(line), line
    assert got[ODD_LINES.index('"unclosed,x')] == ["unclosed,x"]
    assert got[ODD_LINES.index('"a""')] == ['a"']


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_matches_python_csv_on_all_lines(spark, scale):
    lines = read_table(spark, data_folder(scale), "vehicle_lines")
    rows = lines.select("line", csv_fields(F.col("line")).alias("f")).collect()
    for r in rows:
        if r.line.count('"') % 2:
            continue  # an unclosed quote: Python's reader would wait for the next line
        assert list(r.f) == _python_fields(r.line), r.line


NUMBER = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
TEXTS = ["1", " 2 ", "+3", "-4", "4.0", ".5", "5.", "1e3", "1E-2", "nan", "NaN", "+nan", " -NaN ", "-inf", "iNf", "Infinity",
         "n/a", "1d", "0x1p3", "1,5", "", "IV", "1.6L", "\t1", "++1", "1e", "e1", " ", "inf inity"]


def _py_number(text):
    if NUMBER.match(text):
        return float(text.strip())
    word = text.strip().lower()
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", word):
        return float(word)
    return None


def test_number_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t STRING")
    rows = df.select("t", parse_number(F.col("t")).alias("n"), parse_integer(F.col("t")).alias("i")).collect()
    for r in rows:
        want = _py_number(r.t)
        if want is None:
            assert r.n is None, r.t
        elif math.isnan(want):
            assert math.isnan(r.n), r.t
        else:
            assert r.n == want, r.t
        want_int = int(r.t) if re.fullmatch(r" *[+-]?[0-9]+ *", r.t) else None
        assert r.i == want_int, r.t


def _state_machine_split(line: str):
    """The splitting rules as a character-by-character state machine."""
    fields, i, n = [], 0, len(line)
    while True:
        buf = []
        if i < n and line[i] == '"':
            i += 1
            closed = False
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    closed, i = True, i + 1
                    break
                buf.append(line[i])
                i += 1
            if closed:
                while i < n and line[i] != ",":
                    buf.append(line[i])
                    i += 1
        else:
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
        fields.append("".join(buf) or None)
        if i < n and line[i] == ",":
            i += 1
            continue
        return fields


def test_split_matches_state_machine_on_random_lines(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "b", ",", ",", '"', '"', " ", "é", "\t", "1"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "i INT, line STRING")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _state_machine_split(line), repr(line)


def test_field_with_very_many_doubled_quotes(spark):
    text = '""' * 200_000
    got = spark.createDataFrame([(f'a,"{text}",b',)], "line string").select(csv_fields(F.col("line")).alias("f")).first().f
    assert got == ["a", '"' * 200_000, "b"]


def test_numbers_with_a_line_end_are_not_numbers(spark):
    texts = spark.createDataFrame([("4\r",), ("4\n",), (" 4 ",)], "t string")
    got = texts.select(parse_integer(F.col("t")), parse_number(F.col("t")), parse_year(F.concat(F.lit("200"), F.ltrim("t")))).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (None, None, None), (4, 4.0, 2004)]


def test_assessment_is_compiled_by_the_jvm(spark, capsys):
    """The JVM only interprets methods of more than 8000 bytes of code, which is many times slower."""
    lines = spark.range(1).selectExpr("id AS line_id", "'a.csv' AS source_file", "1 AS line_no", "string(id) AS line")
    assess_lines(lines, columns=STORED_COLUMNS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
