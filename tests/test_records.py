"""One delimited file read in many splits gives the rows of a reader that takes it whole."""

from __future__ import annotations

import csv
import io
import random

import pytest

from supplyscore.sources.csv import read_raw_csv


@pytest.mark.parametrize("line_end,split", [("\n", 97), ("\r\n", 211), ("\n", 1 << 27)])
def test_quoted_line_breaks_across_splits(spark, tmp_path, line_end, split):
    """Texts made up for the test, some of them longer than a split."""
    rnd, rows = random.Random(split), []
    for i in range(300):
        words = [rnd.choice(["fine", 'so "so"', "late\n", "\n\n", ",", "ção", "a\r\nb", '"']) for _ in range(rnd.choice([0, 1, 2, 5, 60]))]
        rows.append((str(i), " ".join(words) or None, rnd.choice(["x", None, " y "])))
    for part in range(2):
        text = io.StringIO(newline="")
        out = csv.writer(text, lineterminator=line_end)
        out.writerows([("﻿Key ", "Text", "Last"), *[[v or "" for v in r] for r in rows[part::2]]])
        (tmp_path / f"{part}.csv").write_bytes(text.getvalue().encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = read_raw_csv(spark, str(tmp_path), keep_malformed=True)
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert found.columns[:3] == ["key", "text", "last"]
    assert sorted(got, key=lambda r: int(r[0])) == [(*r, None) for r in rows]
