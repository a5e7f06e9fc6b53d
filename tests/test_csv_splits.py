"""CSV files that many tasks read, against Python's CSV reader."""

from __future__ import annotations

import csv
import io
import random
import tempfile

import pytest

from velotrail.sources.trip_csv import CSV_COLUMNS, read_trip_csv
from velotrail.streaming.batch_state import session_settings


def _cell(pick: random.Random) -> str:
    kind = pick.randrange(12)
    if kind == 0:
        return "\n".join("line" * pick.randrange(40) for _ in range(pick.randrange(2, 30)))
    return ["", "a,b", 'say "hi"', '"', "\n", " padded ", "é", 'x"\n"y', "\n\n\n", "plain", "1"][kind - 1]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_in_many_splits(spark, line_end):
    pick, folder = random.Random(16), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = []
    for name, n in (("a.csv", 700), ("b.csv", 3), ("c.csv", 0)):
        rows = [[_cell(pick) for _ in CSV_COLUMNS] for _ in range(n)]
        if n:
            rows[1] = list(CSV_COLUMNS)  # a header line inside the file
        text = io.StringIO()
        writer = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator=line_end)
        writer.writerow(CSV_COLUMNS)
        for i, row in enumerate(rows):
            writer.writerow(row)
            if i % 50 == 7:
                text.write(line_end)  # an empty line is no row
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text.getvalue())
        want += [(name, i, *row) for i, row in enumerate(rows, 1)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}):
        rows = read_trip_csv(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 40
        assert sorted(tuple(r) for r in rows.collect()) == sorted(want)


def test_short_lines_and_unquoted_empty_cells(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.csv", "w") as file:
        file.write(",".join(CSV_COLUMNS) + '\n1,,"",x\n2')
    rows = sorted(tuple(r)[1:6] for r in read_trip_csv(spark, folder).collect())
    assert rows == [(1, "1", None, "", "x"), (2, "2", None, None, None)]
