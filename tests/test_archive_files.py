"""Loading archive CSV files: no value shifts, changes or gets lost."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from touchline.plans.archive_files import load_archive_files
from touchline.sources.csv_files import MOST_COLUMNS, csv_scan, match_header, read_columns

REQUIRED = "element,fixture,name,team,opponent_team,was_home,minutes,total_points"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="archive-")


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _load(spark, folder):
    teams = spark.createDataFrame([(1, "2020-21", 9, "Rovers")], "comp_id bigint, season string, id bigint, name string")
    return {(r.season, r.element): r for r in load_archive_files(spark, folder, teams).collect()}


def test_values_of_odd_files(spark, folder):
    # made-up files with values that readers often change
    _write(folder, "comp_id=1/2020-21/gws/gw7.csv",
           f"{REQUIRED},value,position\n1,2,\" Ana \"\"A\"\",\nLópez \",\"\",9,True,90,9007199254740993,56.0,GKP\n"
           "2,2,\"a\rb\",X,8,False,0,0,,AM\n3,2,Bo,,7,False,0,-1,,\n")
    _write(folder, "comp_id=1/2021-22/gws/merged_gw.csv",
           f",Round,kickoff_time,{REQUIRED.replace('name,team', 'team,Name')}\n"
           "0,5,2021-08-13 19:00:00.123456,1,2,T,\"line 1\r\nline 2\",9,true,1,2\n1,5,,1,2,T,\"line 1\r\nline 2\",9,true,1,2\n".replace("1,5,,", "0,5,2021-08-13 19:00:00.123456,"))
    _write(folder, "comp_id=1/2021-22/gws/gw9.csv", "")
    found = _load(spark, folder)
    assert set(found) == {("2020-21", 1), ("2020-21", 3), ("2021-22", 1)}
    first, third, other = found["2020-21", 1], found["2020-21", 3], found["2021-22", 1]
    assert first.name == ' Ana "A",\nLópez ' and first.team == "" and first.total_points == 9007199254740993
    assert (first.value, first.gw, first.position, first.opp_team_name, first.was_home) == (56, 7, "GK", "Rovers", True)
    assert (third.team, third.position, third.value, third.opp_team_name) == (None, None, None, None)
    assert (other.gw, other.name, other.team, other.kickoff_time.microsecond) == (5, "line 1\r\nline 2", "T", 123456)


def test_missing_column_or_unreadable_value_fails(spark, folder):
    _write(folder, "comp_id=1/2020-21/gws/gw1.csv", REQUIRED.replace("minutes,", "") + "\n1,2,A,B,9,True,1\n")
    with pytest.raises(PySparkException, match="no column for minutes"):
        _load(spark, folder)
    other = tempfile.mkdtemp(prefix="archive-")
    _write(other, "comp_id=1/2020-21/gws/gw1.csv", REQUIRED + "\n1,2,A,B,9,True,many,1\n")
    with pytest.raises(PySparkException):
        _load(spark, other)


def test_header_matching():
    names = ["GW_", "xG", "expected_goals_conceded", "Expected_Goals", None]
    assert match_header(names, {"gw": ["gw"], "expected_goals": ["expected_goals", "xG"]}) == {"gw": 0, "expected_goals": 1}
    assert match_header(names, {"a": ["xg"], "b": ["xG"]}) == {"b": 1}
    with pytest.raises(ValueError):
        match_header(names, {"team": ["team"]}, ["team"])


def test_scan_finds_types_that_lose_nothing(spark, folder):
    _write(folder, "a.csv", "i,d,b,t,none\n1,1.5,true,01-02,\n")
    _write(folder, "b.csv", "d,i,more\n2,9007199254740993,x\n")
    found = csv_scan(spark, folder).drop("_file")
    assert dict(found.dtypes) == {"i": "bigint", "d": "double", "b": "boolean", "t": "string", "none": "string", "more": "string"}
    assert {r.i for r in found.collect()} == {1, 9007199254740993}


def test_reader_is_as_wide_as_the_files(spark, folder):
    _write(folder, "a.csv", "a,b,c\n1,2,3\n")
    _write(folder, "b.csv", "a\n4\n")
    found = read_columns(spark, folder, {"a": ["a"], "c": ["c"]})
    assert {(r.a, r.c) for r in found.collect()} == {("1", "3"), ("4", None)}
    assert f"c{MOST_COLUMNS}#" not in found._jdf.queryExecution().toString()
    # a header over two lines tells no line's number of columns
    _write(folder, "c.csv", '"x\ny",a,"z\nz",v,w,"u\nu",c\n0,5,0,0,0,0,6\n')
    found = read_columns(spark, folder, {"a": ["a"], "c": ["c"]})
    assert {(r.a, r.c) for r in found.collect()} == {("1", "3"), ("4", None), ("5", "6")}
