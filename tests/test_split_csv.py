"""History CSV files cut in small splits give the rows a single reader gives; all rows are made up for the test."""

import csv
import os
import random
import tempfile

import pytest

from tasadora.schemas import RAW_USED_COLUMNS
from tasadora.sources.history_files import read_listing_csv

TEXTS = ["", "plain", 'says "so", twice', "two\nlines", "a\n\n\nb", '"', "x" * 300, 'ends with "quotes"', "ñandú\n\"€\"", " padded "]


def write_file(path, rows, columns, newline):
    with open(path, "w", encoding="utf-8", newline="") as file:
        out = csv.DictWriter(file, columns, lineterminator=newline, extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)


@pytest.fixture
def small_splits(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_split_files_give_whole_records(spark, small_splits):
    draw = random.Random(2)
    folder = tempfile.mkdtemp(prefix="tasadora-csv-")
    rows = [[{c: draw.choice(TEXTS) for c in RAW_USED_COLUMNS} | {"price": str(k), "extra": "e"} for k in range(n)] for n in (120, 1, 0, 40)]
    orders = [RAW_USED_COLUMNS, RAW_USED_COLUMNS[::-1], RAW_USED_COLUMNS, ["extra", *RAW_USED_COLUMNS[1:]]]
    rows[0][5]["description"] = "one record over many blocks\n" * 200
    for k, (part, order) in enumerate(zip(rows, orders)):
        write_file(os.path.join(folder, f"f {k}+.csv"), part, order, "\n")
    found = read_listing_csv(spark, [folder])
    expected = [(f"f {k}+.csv", *[(r[c] if c in order else None) or None for c in RAW_USED_COLUMNS])
                for k, (part, order) in enumerate(zip(rows, orders)) for r in part]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_windows_line_ends_and_a_stray_quote(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="tasadora-csv-")
    rows = [dict.fromkeys(RAW_USED_COLUMNS, "v") | {"price": str(k), "description": "a, b"} for k in range(30)]
    write_file(os.path.join(folder, "crlf.csv"), rows, RAW_USED_COLUMNS, "\r\n")
    write_file(os.path.join(folder, "stray.csv"), rows, RAW_USED_COLUMNS, "\n")
    with open(os.path.join(folder, "stray.csv"), "a", encoding="utf-8") as file:
        file.write(",".join(["6\" pipe"] * len(RAW_USED_COLUMNS[:1]) + ["v"] * (len(RAW_USED_COLUMNS) - 1)) + "\n")
    found = [(r.file_name, r.price, r.description) for r in read_listing_csv(spark, [folder]).collect()]
    assert sorted(found) == sorted([(name, str(k), "a, b") for name in ("crlf.csv", "stray.csv") for k in range(30)] + [("stray.csv", "v", "v")])
