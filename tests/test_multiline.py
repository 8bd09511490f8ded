"""Records that span lines, on made-up files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

import pytest

from strata.operators import sequence
from strata.sources.multiline import csv_records

LINES = "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, line_number int, line string"
AT = dt.datetime(2014, 1, 1)
FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')


def landed(spark, files):
    rows = [
        (0, i, f"source_erp/LOC_A101_20140101_{i}.csv", AT, n + 1, line)
        for i, text in enumerate(files) for n, line in enumerate(text.split("\n"))
    ]
    return spark.createDataFrame(rows, LINES)


def loads(text: str) -> bool:
    """Whether a line is two texts of 50 characters at most, by the rules of the landed files."""
    text = text.removesuffix("\r")
    first = FIELD.match(text)
    second = text[first.end() :]
    if not second.startswith(",") or FIELD.fullmatch(second[1:]) is None:
        return False
    values = [v[1:-1].replace('""', '"') if v.startswith('"') else v for v in (first[0], second[1:])]
    return all(len(v) <= 50 for v in values)


def slow_records(text: str) -> list[tuple]:
    lines = text.split("\n")
    odd = [n for n in range(1, len(lines)) if lines[n].count('"') % 2]
    found, n = [], 1
    while n < len(lines):
        last = next((o for o in odd if o > n), None) if n in odd else None
        joined = "\n".join(lines[n : last + 1]) if last else ""
        if last and loads(joined):
            found.append((n + 1, last + 1, joined, True))
            n = last
        elif lines[n].removesuffix("\r"):
            found.append((n + 1, n + 1, lines[n], loads(lines[n])))
        n += 1
    return found


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Files are cut into blocks at every few lines, so that fields reach over the cuts."""
    monkeypatch.setattr(sequence.kept_position, "__defaults__", ("position", 3))


def test_same_as_csv_reader_on_well_formed_files(spark):
    draw = random.Random(1)
    files, expected = [], {}
    for i in range(30):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL)
        writer.writerow(["CID", "CNTRY"])
        records = [[f"CU-{draw.randint(0, 99)}", "".join(draw.choices(["a", "\n", '"', ",", "é "], k=draw.randint(1, 12)))] for _ in range(12)]
        writer.writerows(records)
        files.append(out.getvalue().removesuffix("\n"))
        expected[i] = records
    found: dict = {i: [] for i in expected}
    for r in sorted(csv_records(landed(spark, files)).collect()):
        assert r.loadable
        found[r.delivery_id] += list(csv.reader(io.StringIO(r.record, newline="")))
    assert found == expected


def test_stray_quotes_cost_only_their_line(spark):
    draw = random.Random(2)
    parts = ["a,b", 'a,"b', 'c"', '"x', 'y",z', "plain", "", "\r", 'd,"e"', '"', 'q"q,"r', 's",t"', "k" * 60 + ",v", 'm,"n\r', 'o"\r']
    files = ["CID,CNTRY\n" + "\n".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(60)]
    files.append('CID,CNTRY\na,"b\n' + "c,d\n" * 300 + 'e"')
    found: dict = {i: [] for i in range(len(files))}
    for r in sorted(csv_records(landed(spark, files)).collect()):
        found[r.delivery_id].append(tuple(r)[1:])
    assert found == {i: slow_records(text) for i, text in enumerate(files)}
