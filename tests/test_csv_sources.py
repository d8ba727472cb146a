"""CSV feeds with drifting headers, and column pruning operators."""

import os
import tempfile

import pytest

from touchline.operators.columns import (drop_columns_like, drop_empty_columns, drop_sparse_columns,
                                         drop_zero_columns, project_rename, resolve_columns)
from touchline.sources.csv_files import csv_scan, csv_sink, labelled_scan, period_scan


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="csv-")


def test_files_with_different_column_order_align_by_name(spark, folder):
    # made-up weekly files whose columns come in different orders
    _write(folder, "2020-21/gws/gw1.csv", "name,element,minutes,a,b\nAna,1,90,0,0\n")
    _write(folder, "2020-21/gws/gw2.csv", "minutes,name,element,a,b\n45,Bo,2,0,0\n")
    _write(folder, "2020-21/gws/gw4.csv", "minutes,name,element,a,b\n10,\"Cé \"\"C\"\"\",3,0,0\n")
    df = period_scan(spark, os.path.join(folder, "2020-21/gws/gw{n}.csv"), range(1, 6))
    got = sorted((r.name, r.element, r.minutes, r.gw) for r in df.collect())
    assert got == [("Ana", 1, 90, 1), ("Bo", 2, 45, 2), ('Cé "C"', 3, 10, 4)]
    stopped = period_scan(spark, os.path.join(folder, "2020-21/gws/gw{n}.csv"), range(1, 6), on_gap="stop")
    assert sorted(r.gw for r in stopped.collect()) == [1, 2]
    with pytest.raises(FileNotFoundError):
        period_scan(spark, os.path.join(folder, "2020-21/gws/gw{n}.csv"), range(1, 6), on_gap="fail")


def test_labelled_scan_and_sink_round_trip(spark, folder):
    a = _write(folder, "in/a.csv", "id,name\n1,Ana\n")
    b = _write(folder, "in/b.csv", "name,id,extra\nBo,2,x\n")
    df = labelled_scan(spark, {"2020-21": a, "2021-22": b})
    rows = sorted((r.season, r.id, r.name, r.extra) for r in df.collect())
    assert rows == [("2020-21", 1, "Ana", None), ("2021-22", 2, "Bo", "x")]
    out = os.path.join(folder, "out")
    csv_sink(df, out)
    back = csv_scan(spark, out + "/*.csv").drop("_file")
    assert sorted((r.season, r.id, r.name, r.extra) for r in back.collect()) == rows


def test_column_operators(spark):
    df = spark.createDataFrame([(1, None, 0, 1.0, "x", 0), (2, None, 0, None, "y", None)],
                               "k INT, empty INT, zero INT, half DOUBLE, home_pct STRING, zn INT")
    assert drop_empty_columns(df).columns == ["k", "zero", "half", "home_pct", "zn"]
    assert drop_zero_columns(df).columns == ["k", "empty", "half", "home_pct", "zn"]
    assert drop_sparse_columns(df, 0.5).columns == ["k", "zero", "half", "home_pct", "zn"]
    assert drop_sparse_columns(df, 0.4).columns == ["k", "zero", "home_pct"]
    assert drop_columns_like(df, "pct").columns == ["k", "empty", "zero", "half", "zn"]
    r = resolve_columns(spark.createDataFrame([(1, 2)], "Round_ INT, GameWeekNo INT"),
                        {"round": ["round"], "gw": ["week"]})
    assert r.columns == ["round", "gw"]
    with pytest.raises(ValueError):
        resolve_columns(df, {"x": ["nothing"]}, required=["x"])
    assert project_rename(df, keep=["k", "half"], rename={"half": "h"}).columns == ["k", "h"]
    with pytest.raises(ValueError):
        project_rename(df, keep=["nope"])
    assert project_rename(df, keep=["nope", "k"], strict=False).columns == ["k"]
