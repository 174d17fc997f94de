"""Net changes, asset batches, phrase search and the key filter."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from jerarca.functions.lexemes import positioned_lexemes
from jerarca.operators import audit as AU
from jerarca.operators.cascade import apply_changes
from jerarca.operators.membership import key_filter, may_have_key
from jerarca.operators.versions import change_feed
from jerarca.plans import asset_batches as AB
from jerarca.plans import cascade as CP
from jerarca.plans import search as S
from jerarca.sources.tables import read_table
from tests.brute_cascade import simulate_rows
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_changes_lead_from_old_to_new(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = {(row["nombre_tabla"], row["id_registro"]): (row["operacion"], row["valores_anteriores"], row["valores_nuevos"])
             for row in CP.dimension_net_changes(spark, base).collect()}
    new, expected = simulate_rows(base)[0], {}
    for table, key in AU.TABLE_KEYS.items():
        cut = lambda row: None if row is None else {name: row.get(name) for name in AU.TABLE_COLUMNS[table]}
        old = {row[key]: cut(row) for row in pq.read_table(f"{base}/{table}.parquet").to_pylist()}
        for row in old.keys() | new[table].keys():
            before, after = old.get(row), cut(new[table].get(row))
            if before != after:
                expected[table, row] = "INSERT" if before is None else "DELETE" if after is None else "UPDATE", before, after
    parsed = lambda text: None if text is None else json.loads(text)
    assert {key: (op, parsed(before), parsed(after)) for key, (op, before, after) in found.items()} == expected


def test_feed_of_two_versions(spark, data_root):
    old = {table: read_table(spark, f"{data_root}/odd", table) for table in AU.TABLE_KEYS}
    families = old["item_familia"]
    new = old | {"item_familia": families.where("id_familia % 5 > 0").selectExpr(
        *[f"if(id_familia % 7 = 0, upper(concat(nombre_familia, 'x')), {name}) {name}" if name == "nombre_familia" else name
          for name in families.columns])}
    feed = change_feed(old, new, dt.datetime(2026, 2, 1), "7", first_seq=10)
    seqs = [row["seq"] for row in feed.orderBy("seq").collect()]
    assert seqs == list(range(10, 10 + len(seqs))) and seqs
    result = apply_changes(*old.values(), feed)
    columns = AU.TABLE_COLUMNS["item_familia"]
    assert (sorted(map(str, result.tables["item_familia"].select(*columns).collect()))
            == sorted(map(str, new["item_familia"].select(*columns).collect())))
    assert AU.audit_records(feed).where("id_registro is null").count() == 0
    assert change_feed(old, old, dt.datetime(2026, 2, 1)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_asset_batch_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(AB.asset_batch_load(spark, base), AB.ASSET_BATCH_LOAD_SQL, base)


def test_filter_loses_no_key(spark):
    keys = spark.range(0, 60_000, 3).selectExpr("id", "if(id % 2 = 0, null, 'x') name")
    rows = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, null, 'x') name", "1 bits")
    kept = may_have_key(rows, ["id", "name"], key_filter(keys, ["id", "name"])).select("id").collect()
    ids = {row["id"] for row in kept}
    assert ids >= set(range(0, 60_000, 3)) and len(ids) < 20_100


def test_phrases_equal_a_scan_of_every_text(spark, data_root):
    base = f"{data_root}/sf0.01"
    families = read_table(spark, base, "item_familia").collect()
    names = [row["nombre_familia"] for row in families if row["nombre_familia"] and len(row["nombre_familia"].split()) > 3]
    phrases = ("de la", "", "TORNILLO de Acero", *[" ".join(name.split()[at:at + 3]) for name in names[:40] for at in (0, 1)])
    index = S.family_search_index(spark, base)
    hits = S.phrase_search(index, read_table(spark, base, "item_familia"), list(phrases))
    assert "In(lexeme" in hits._jdf.queryExecution().toString()
    found = {(row["phrase"], row["id_familia"]): list(row["positions"]) for row in hits.collect()}
    expected = {}
    for row in families:
        text = dict(positioned_lexemes(f"{row['codigo_familia'] or ''} {row['nombre_familia'] or ''}"))
        for phrase in phrases:
            lexemes = positioned_lexemes(phrase)
            starts = [at for at in text if lexemes and all(
                text.get(at + place - lexemes[0][0]) == lexeme for place, lexeme in lexemes)]
            if starts:
                expected[phrase, row["id_familia"]] = starts
    assert found == expected and len(found) > 40
    assert S.family_phrase_search(spark, base).columns == ["phrase", "id_familia", "nombre_familia", "positions"]
