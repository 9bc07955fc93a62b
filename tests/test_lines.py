"""Descriptor schemas, line parsing and line validation on made-up lines."""

from __future__ import annotations

from sieveline.sources.descriptor import Layout, descriptor_schema
from sieveline.sources.lines import is_well_formed, line_problem, malformed_lines, parse_lines, well_formed, with_fields


def _specs(spark):
    rows = [
        (1, "kdd", 1, "duration", "continuous"),
        (2, "kdd", 2, "service", "symbolic"),
        (3, "kdd", 3, "land", "symbolic"),
        (4, "kdd", 4, "class", "symbolic"),
        (5, "kdd", 5, "level", "continuous"),
        (6, "banknote", 1, "variance", "continuous"),
        (7, "banknote", 2, "class", "integer"),
    ]
    return spark.createDataFrame(rows, "field_id int, dataset string, position int, name string, kind string")


def test_descriptor_types_and_roles(spark):
    got = {(r["dataset"], r["name"]): (r["spark_type"], r["role"]) for r in descriptor_schema(_specs(spark)).collect()}
    assert got[("kdd", "service")] == ("string", "feature")
    assert got[("kdd", "land")] == ("double", "feature")
    assert got[("kdd", "class")] == ("string", "label")
    assert got[("kdd", "level")] == ("double", "dropped")
    assert got[("banknote", "class")] == ("double", "label")


def _lines(spark):
    # made-up connection lines, including dirty ones
    rows = [
        (1, "a", "x,b,0,smurf,3"),
        (2, "a", "3,c"),
        (3, "a", "4,d,1,normal,5,extra"),
        (4, "a", "5,e,0,normal.,2"),
        (5, "a", ""),
        (6, "a", "3.,f,-2,normal,1"),
        (7, "a", "1,g,1.2.3,normal,1"),
        (8, "a", "1,,0,Normal,NaN"),
    ]
    return spark.createDataFrame(rows, "line_id long, source string, line string")


def test_parse_lines(spark):
    layout = Layout.from_specs(_specs(spark), "kdd")
    got = {r["line_id"]: tuple(r)[2:] for r in parse_lines(_lines(spark), layout).collect()}
    assert 5 not in got
    assert got[1] == (None, "b", 0.0, "attack")
    assert got[2] == (3.0, "c", None, "attack")
    assert got[3] == (4.0, "d", 1.0, "normal")
    assert got[4] == (5.0, "e", 0.0, "attack")
    assert got[6] == (3.0, "f", -2.0, "normal")
    assert got[7] == (1.0, "g", None, "normal")
    assert got[8] == (1.0, "", 0.0, "attack")


def test_malformed_lines(spark):
    layout = Layout.from_specs(_specs(spark), "kdd")
    got = {r["line_id"]: (r["n_fields"], r["problem"], r["bad_field"]) for r in malformed_lines(_lines(spark), layout).collect()}
    assert got == {
        1: (5, "bad_number", "duration"),
        2: (2, "missing_fields", None),
        3: (6, "extra_fields", None),
        5: (0, "empty", None),
        7: (5, "bad_number", "land"),
        8: (5, "bad_number", "level"),
    }
    kept = {r["line_id"] for r in well_formed(_lines(spark), layout).select("line_id").collect()}
    assert kept == {4, 6}


def test_one_pattern_finds_the_lines_without_a_problem(spark):
    layout = Layout.from_specs(_specs(spark), "kdd")
    # made-up lines with line breaks, signs and points in odd places
    texts = ["1,b,0,normal,3\n", "1,b\n,0,,3", "-1.,,0.5,normal,-0", "--1,b,0,x,3", "1,b,0,x,.5", ",,,,", "1,b,0,x,", "1,b,0,x,3,", None]
    lines = _lines(spark).unionByName(spark.createDataFrame([(10 + i, "a", t) for i, t in enumerate(texts)], "line_id long, source string, line string"))
    checked = with_fields(lines).select(is_well_formed(layout).alias("fits"), line_problem(layout).isNull().alias("sound")).collect()
    assert [r["fits"] for r in checked] == [r["sound"] for r in checked]
    assert sum(r["fits"] for r in checked) == 4
