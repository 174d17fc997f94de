"""Catalog extract parsing against Python's csv module, and the text sinks."""

from __future__ import annotations

import csv
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from jerarca.functions.values import MISSING_TOKENS
from jerarca.plans import sources as S
from jerarca.sources.catalog_text import parse_catalog_lines, read_latin1_lines


def _brute(base):
    rows = sorted(pq.read_table(f"{base}/catalog_lines.parquet").to_pylist(), key=lambda r: r["line_no"])
    header = next(csv.reader([rows[0]["line"]], delimiter=";", quotechar='"'))
    parsed, bad = {}, {}
    for r in rows[1:]:
        if r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]], delimiter=";", quotechar='"'))
        if len(fields) > len(header):
            bad[r["line_no"]] = (r["line"], len(fields))
            continue
        fields = fields + [None] * (len(header) - len(fields))
        parsed[r["line_no"]] = tuple(None if f in MISSING_TOKENS else f for f in fields)
    return parsed, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_csv_module(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    parsed, bad = _brute(base)
    got = {r[0]: tuple(r[1:]) for r in S.catalog_csv_scan(spark, base).collect()}
    assert got == parsed
    got_bad = {r["line_no"]: (r["line"], r["fields"]) for r in S.catalog_bad_lines(spark, base).collect()}
    assert got_bad == bad


def test_latin1_file_round_trip(spark):
    """A Latin-1 file with a short line, an extra field, NA and a leading-zero code."""
    folder = tempfile.mkdtemp(prefix="latin1-")
    path = os.path.join(folder, "catalogo.csv")
    text = ("A;B;C\n"
            "02;NIÑO;x\n"
            "03;NA\n"
            "04;\"P;Q\";\"di\"\"jo\"\n"
            "05;a;b;c\n"
            "06;\"ab\"cd;\n")
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    lines = read_latin1_lines(spark, path)
    rows = sorted(tuple(r)[1:] for r in parse_catalog_lines(lines).collect())
    assert rows == [("02", "NIÑO", "x"), ("03", None, None), ("04", "P;Q", 'di"jo'),
                    ("06", "abcd", None)]
    expected = next(csv.reader(['06;"ab"cd;'], delimiter=";", quotechar='"'))
    assert expected == ["06", "abcd", ""]


def test_seed_files_round_trip(spark, data_root):
    """Seed lines written as text files read back into the dimension rows."""
    from jerarca.plans.exports import seed_export_lines
    from jerarca.sources.exports import parse_seed_lines, read_seed_files
    base = f"{data_root}/odd"
    lines = seed_export_lines(spark, base)
    folder = tempfile.mkdtemp(prefix="seeds-")
    for t in ("item_grupo", "item_clase", "item_familia"):
        rows = sorted((r["line_no"], r["line"]) for r in lines.where(f"table_name = '{t}'").collect())
        with open(os.path.join(folder, f"{t}.sql"), "w", encoding="utf-8") as f:
            f.write("\n".join(line for _, line in rows) + "\n")
    back = None
    for t in ("item_grupo", "item_clase", "item_familia"):
        part = read_seed_files(spark, os.path.join(folder, f"{t}.sql"), t)
        back = part if back is None else back.unionByName(part)
    got = sorted(tuple(r) for r in parse_seed_lines(back).collect())
    want = sorted(tuple(r) for r in parse_seed_lines(lines).collect())
    assert got == want and len(got) > 6000


def test_code_list_scan_keeps_leading_zeros(spark):
    from jerarca.sources.tables import code_list_scan
    folder = tempfile.mkdtemp(prefix="codes-")
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("CODIGO_ITEM,DESCRIPCION\n020100010001,A\n 0301 ,B\n")
    rows = [r["CODIGO_ITEM"] for r in code_list_scan(spark, path, "csv").collect()]
    assert rows == ["020100010001", " 0301 "]
