"""Records over several lines, against Python's csv module reading the whole file."""

from __future__ import annotations

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jerarca.plans import catalog as C
from jerarca.plans import sources as S
from jerarca.sources import catalog_records as CR
from jerarca.sources import catalog_text as CT
from jerarca.sources.tables import CATALOG_COLUMNS
from tests.oracle import duck_rows


def invented_lines(seed: int, closed: bool) -> list[str]:
    draw = random.Random(seed)
    field = lambda: draw.choice(["", "a", "b c", 'q"x', '"quoted; one"', '"say ""so"""', '"two\nlines"', '"\n\n;""\n"x',
                                 '"a\n""b"" c\nd"', "NA"])
    rows = [";".join(field() for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(1, 60))]
    return "\n".join(["A;B;C", *rows, *([] if closed else ['x;"never closed', 'y;z', '', 'a;b;c'])]).split("\n")


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 1), (3, 1000), (4, 7)])
@pytest.mark.parametrize("closed", [True, False])
def test_records_equal_the_csv_module(spark, monkeypatch, seed, width, closed):
    monkeypatch.setattr(CR, "segment_width", lambda *_: width)
    lines = invented_lines(seed, closed)
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").repartition(4)
    records, unclosed = CR.catalog_records(table)
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""), delimiter=";")
    expected, start = {}, 0
    for fields in reader:
        expected[start] = fields
        start = reader.line_num
    assert (unclosed is None) == closed
    if not closed:
        assert unclosed == max(expected)
        expected.pop(unclosed)
    found = {row["line_no"]: row["fields"] for row in records.select("line_no", CT.split_fields("line").alias("fields")).collect()}
    assert {key: [CT._python_unquote(f) for f in fields] if fields != [""] else [] for key, fields in found.items()} == expected


def parsed_by_csv(lines: list[str]) -> list[tuple]:
    """Rows of the catalog as the csv module reads them, short ones padded and long ones left out."""
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""), delimiter=";")
    width = len(next(reader))
    return [tuple(fields + [None] * (width - len(fields))) for fields in reader if 0 < len(fields) <= width]


@pytest.mark.parametrize("folder", ["given", "broken lines"])
def test_imported_dimensions(spark, data_root, tmp_path, folder):
    lines = [row["line"] for row in spark.read.parquet(f"{data_root}/odd/catalog_lines.parquet").orderBy("line_no").collect()]
    if folder != "given":  # invented records with line breaks, spread over the given ones
        fields = ["B", "SUMINISTROS", "77", '"GRUPO\nNUEVO"', "01", '"CLASE ""A""\n\n; B"', "0001", '"FAMILIA\n1"', "0001", "X"]
        for at in range(len(lines), 0, -40):
            lines[at:at] = ";".join([*fields[:7], f'"FAMILIA\n{at}"', *fields[8:]]).split("\n")
    pq.write_table(pa.table({"line_no": range(len(lines)), "line": lines}), tmp_path / "catalog_lines.parquet")
    rows = parsed_by_csv(lines)
    pq.write_table(pa.table({"row_seq": range(len(rows))} | {
        name: pa.array(column, pa.string()) for name, column in zip(CATALOG_COLUMNS, zip(*rows, strict=True), strict=True)}),
        tmp_path / "catalog_flat.parquet")
    found = {(row["table_name"], row["id"]): tuple(row)[2:] for row in S.catalog_file_import(spark, str(tmp_path)).collect()}
    expected = {}
    for table, sql in (("item_grupo", C.GROUP_DIMENSION_SQL), ("item_clase", C.CLASS_DIMENSION_SQL),
                       ("item_familia", C.FAMILY_DIMENSION_SQL)):
        for row in duck_rows(sql, str(tmp_path))[1]:
            key, rest = row[0], row[1:]
            expected[table, key] = {"item_grupo": lambda code, name, kind, sort, _: (code, name, None, kind, sort, None),
                                    "item_clase": lambda code, name, up, _: (code, name, None, None, None, up),
                                    "item_familia": lambda code, seq, name, up, _: (code, name, seq, None, None, up)}[table](*rest)
    assert found == expected
