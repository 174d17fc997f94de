"""Long and malformed text, blank codes, folder tables and empty feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jerarca.operators.items import resolve_roots
from jerarca.operators.lookup import first_seen_ids, resolve_codes
from jerarca.plans import activation, audit, catalog, rooms, streams
from jerarca.sources.catalog_text import parse_catalog_lines
from jerarca.sources.exports import parse_seed_lines, seed_lines


def test_long_quoted_and_unclosed_fields(spark):
    long, quotes = "x;" * 50_000, '""' * 5_000
    lines = ["A;B", f'"{long}";b', f'"{quotes}";b', '"abc;def', 'a;"c;d', 'e"f;g']  # made up for the test
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows = [tuple(r)[1:] for r in parse_catalog_lines(table).orderBy("line_no").collect()]
    assert rows == [(long, "b"), ('"' * 5_000, "b"), ("abc;def", None), ("a", "c;d"), ('e"f', "g")]


def test_seed_lines_keep_line_breaks_and_long_names(spark):
    names = ["A\nB", "it's " * 20_000, "C"]  # made up for the test
    dim = spark.createDataFrame(
        [(i, f"0{i}", name, "B", True, "SU") for i, name in enumerate(names, 2)],
        "id_grupo int, codigo_grupo string, descripcion_grupo string, tipo string, activo boolean, tipo_bien string")
    back = parse_seed_lines(seed_lines(dim, "item_grupo")).orderBy("id").collect()
    assert [row["nombre"] for row in back] == names


def test_blank_codes_find_no_item(spark):
    items = spark.createDataFrame([(7, ""), (8, "A"), (9, None)], "id_item long, cod_item string")
    codes = spark.createDataFrame([(1, " \t"), (2, ""), (3, None), (4, " A ")], "row_seq long, CODIGO_ITEM string")
    found = resolve_codes(codes, items)
    assert [r["id_item"] for r in found.orderBy("row_seq").collect()] == [0, 0, 0, 8]
    assert [r["_id"] for r in first_seen_ids(found).collect()] == [8]


def test_roots_of_long_chains_next_to_cycles(spark):
    links = [(i, i + 1 if i < 40 else None) for i in range(1, 41)] + [(50, 51), (51, 50), (60, 99)]
    found = {r["id_item"]: r for r in resolve_roots(
        spark.createDataFrame(links, "id_item long, id_item_sup long")).collect()}
    assert all((found[i]["root_id"], found[i]["depth"]) == (40, 40 - i) for i in range(1, 41))
    assert found[50]["cyclic"] and found[51]["cyclic"] and found[60]["broken"]


@pytest.fixture(scope="module", params=["parts", "empty"])
def folder_tables(request, spark, data_root, tmp_path_factory):
    """The small tables, each as a folder of part files; the feeds are empty in one case."""
    base = str(tmp_path_factory.mktemp(request.param))
    for name in ("item_activar", "item_master", "catalog_changes", "ambiente_changes"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if request.param == "empty" and name != "item_master":
            table = table.where("false")
        table.repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("stream, batch", [
    (streams.activation_lookup_stream, activation.item_activation),
    (streams.dimension_audit_stream, audit.dimension_audit_log),
    (streams.room_history_stream, rooms.room_history),
    (streams.room_current_state_stream, rooms.room_current_state)])
def test_streams_read_folder_tables(spark, folder_tables, stream, batch):
    streamed, whole = stream(spark, folder_tables), batch(spark, folder_tables)
    assert set(streamed.columns) == set(whole.columns)
    rows = lambda table: sorted(map(repr, table.select(whole.columns).collect()))
    assert rows(streamed) == rows(whole)


def test_jobs_leave_nothing_cached(spark, data_root):
    spark.catalog.clearCache()
    base = f"{data_root}/sf0.001"
    for job in (catalog.catalog_coverage_summary, activation.resolved_id_list):
        job(spark, base).agg(F.count(F.lit(1))).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
