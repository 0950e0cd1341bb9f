"""Age matrices: made-up wide CSV files read into the long form."""

from __future__ import annotations

import os
import tempfile

import pytest

from civicseries.sources.age_matrices import read_age_matrix


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_read_age_matrix(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rates: headers are age labels, one cell empty, values padded with spaces.
    _write(os.path.join(root, "r1"), "fert.csv", "year,15-19,20-24,25+\n2001,0.05, 0.12 ,\n2002,0.04,0.11,0.02\n")
    _write(os.path.join(root, "r2"), "fert.csv", "year,15-19,20-24,25+\n2001,0.06,0.13,0.03\n")
    got = sorted((os.path.basename(os.path.dirname(r.path)), r.year, r.age, r.value)
                 for r in read_age_matrix(spark, root).collect())
    assert got == [("r1", 2001, 0, 0.05), ("r1", 2001, 1, 0.12), ("r1", 2002, 0, 0.04), ("r1", 2002, 1, 0.11),
                   ("r1", 2002, 2, 0.02), ("r2", 2001, 0, 0.06), ("r2", 2001, 1, 0.13), ("r2", 2001, 2, 0.03)]


def test_named_year_column_and_bad_values(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "m.csv", "0-4,anio,5-9\n1.5,1999,2.5\n")
    got = [(r.year, r.age, r.value) for r in read_age_matrix(spark, root, year_column="anio").orderBy("age").collect()]
    assert got == [(1999, 0, 1.5), (1999, 1, 2.5)]
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(bad, "m.csv", "year,0-4\n1999,n/a\n")
    with pytest.raises(Exception):
        read_age_matrix(spark, bad).collect()


def test_matrices_of_one_file_are_told_apart_by_keys(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "m.csv", 'region,year,0-4,5-9\n"a ""b""",1999,1.5,2.5\nc,1999,,3.5\n')
    got = sorted((r.region, r.year, r.age, r.value) for r in read_age_matrix(spark, root, keys=["region"]).collect())
    assert got == [('a "b"', 1999, 0, 1.5), ('a "b"', 1999, 1, 2.5), ("c", 1999, 1, 3.5)]
