"""Observation-file and station-list parsing, against a plain-Python reading of the same bytes."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from helpers import data_dir

RUN_DATE = dt.date(2025, 1, 15)
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
ENTRY_SCHEMA = "member_index long, archive_uri string, member_path string, content binary"


def python_parse_csv(content: bytes):
    """(line_no, fields or None, reason or None) for each data line, framed as the loader frames files."""
    text = content.decode("latin-1")
    if text.endswith("\n"):
        text = text[:-1]
    lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
    n = len(lines)
    kept = [(i, line) for i, line in enumerate(lines, 1) if i > 12 and i < n and line != ""]
    out = []
    for no, line in kept[1:]:
        f = line.split(",")
        if len(f) != 11:
            out.append((no, line, None, "field_count"))
            continue
        vals = [None if v in ("", " ") else v for v in f]
        date = None
        if vals[1] is not None:
            m = DATE.fullmatch(vals[1])
            try:
                date = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
            except ValueError:
                date = None
            if date is None:
                out.append((no, line, None, "bad_date"))
                continue
        if any(v is not None and not NUMBER.fullmatch(v) for v in vals[2:]):
            out.append((no, line, None, "bad_number"))
            continue
        out.append((no, line, (vals[0], date, *[None if v is None else float(v) for v in vals[2:]]), None))
    return out


def python_rows(folder: str):
    table = pq.read_table(f"{folder}/archive_entries.parquet").to_pylist()
    good, bad = [], []
    for e in table:
        path = e["member_path"]
        year = path[-10:-6]
        if not (path.endswith(".csv") and year.isdigit() and int(year) >= 2012):
            continue
        state = path.split("/")[1].upper()
        for no, line, fields, reason in python_parse_csv(e["content"]):
            if reason is None:
                good.append((e["member_index"], no, *fields, state))
            else:
                bad.append((e["member_index"], no, line, reason))
    return good, bad


def _member(spark, path: str, content: bytes):
    return spark.createDataFrame([(1, "s3://b/x_2024-01-01.tgz", path, bytearray(content))], ENTRY_SCHEMA)


PREAMBLE = b"".join(b"preamble %d\r\n" % i if i % 3 else b"\r\n" for i in range(1, 13))
HEADER = b"Station,Date,(mm),(mm),(mm),(\xb0C),(\xb0C),(%),(%),(m/sec),(MJ/sq m)\r\n"


def _number(v):
    return float(v) if v is not None and re.fullmatch(r"[+-]?[0-9]*\.?[0-9]+", v) else None


def python_station_rows(content: bytes):
    out = []
    text = content.decode("utf-8")
    if text.endswith("\n"):
        text = text[:-1]
    for no, line in enumerate(text.split("\n"), 1):
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        cut = [line[a:b].strip() or None for a, b in ((0, 8), (8, 12), (12, 18), (18, 59), (59, 75), (75, 84), (84, 94))]
        sid = cut[0]
        if sid is not None and len(sid) < 6:
            sid = sid.rjust(6, "0")
        since = None
        if cut[4] and re.fullmatch(r"[0-9]{8}\.\.", cut[4]):
            try:
                since = dt.datetime.strptime(cut[4][:8], "%Y%m%d").date()
            except ValueError:
                since = None
        out.append((no, sid, cut[1], cut[2], cut[3], since, _number(cut[5]), _number(cut[6])))
    return out


def test_ingest_stats_match_python(spark):
    from stationlake.plans import ingest

    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/archive_entries.parquet").to_pylist()
    expected = {}
    for e in table:
        path, uri = e["member_path"], e["archive_uri"]
        s = expected.setdefault(uri, [0, 0, 0, 0, 0, 0, 0])
        year = path[-10:-6]
        included = path.endswith(".csv") and year.isdigit() and int(year) >= 2012
        s[0] += 1
        s[1] += path.endswith(".csv")
        s[2] += path.endswith(".txt")
        s[3] += included
        s[4] += len(e["content"])
        if included:
            for _, _, _, reason in python_parse_csv(e["content"]):
                s[5 if reason is None else 6] += 1
    got = {
        r.archive_uri: [r.members, r.csv_members, r.station_lists, r.included_csv, r.content_bytes, r.parsed_lines,
                        r.malformed_lines]
        for r in ingest.snapshot_ingest_stats(spark, folder).collect()
    }
    assert got == expected


def test_station_id_conflicts_match_python(spark):
    from stationlake.plans import ingest

    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/archive_entries.parquet").to_pylist()
    last = {}
    for e in table:
        if e["member_path"].endswith(".txt"):
            if e["archive_uri"] not in last or e["member_index"] > last[e["archive_uri"]]["member_index"]:
                last[e["archive_uri"]] = e
    groups = {}
    for uri, e in last.items():
        for no, sid, *attrs in python_station_rows(e["content"]):
            if sid is not None:
                groups.setdefault((uri, sid), []).append((no, tuple(attrs)))
    expected = sorted(
        (uri, sid, len(rows), len({a for _, a in rows}), min(n for n, _ in rows))
        for (uri, sid), rows in groups.items()
        if len(rows) > 1
    )
    got = sorted(tuple(r) for r in ingest.station_id_conflicts(spark, folder).collect())
    assert got == expected
