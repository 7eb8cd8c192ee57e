"""Text-line scans and jobs: strict failure, schema-on-read, quarantine, staged histogram jobs,
catalog tables and binary key/value hand-over."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from skein.operators.degrees import degree_histogram
from skein.sources.sequence import read_pairs, write_pairs

# Made-up follower lines for the tests: a header, padded, signed, hex, exponent, NULL markers,
# blank lines, a missing field, an extra field, a 64-bit overflow, CRLF endings and repeats.
ODD_LINES = [
    "user_id,follower_id", "3,1", "3,1", "4,1\r", " 5,2", "6,-2", "7,0x1F", "8,1e3", "\\N,3",
    "", "   ", "9", "10,11,12", "9223372036854775808,1", "12,+4", "13,2 ", "2,2", "5,3",
]
CLEAN_LINES = ["3,1", "3,1", "4,1", "5,2", "6,-2", "10,11,12", "2,2", "5,3", "7,1"]


def write_text(spark, folder, lines, name="in"):
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_insert_overflow_fails(spark, scratch):
    from skein.sources.catalog import create_table, insert_into
    create_table(spark, "t_overflow", "follower_id bigint, n_followed int", f"{scratch}/t")
    big = spark.createDataFrame([(1, 3_000_000_000)], "id bigint, degree bigint")
    with pytest.raises(PySparkException):
        insert_into(big, "t_overflow")


def test_pairs_roundtrip_and_overflow(spark, scratch):
    df = spark.createDataFrame([(1, 2), (2 ** 40, 7), (-5, 0)], "id bigint, degree bigint")
    write_pairs(df, f"{scratch}/p", "id bigint, degree bigint")
    back = read_pairs(spark, f"{scratch}/p", "id bigint, degree bigint")
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception, match="does not fit"):
        write_pairs(df, f"{scratch}/q", "id int, degree int")
