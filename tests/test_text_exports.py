"""Text folding, literals, UUIDs, search postings and load-file exports."""

from __future__ import annotations

import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from jerarca.functions.lexemes import spanish_stem, text_lexemes, word_lexeme
from jerarca.functions.text import normalize_text
from jerarca.plans import exports as EX
from jerarca.plans import search as SE
from jerarca.plans import text as TX
from jerarca.plans.assets import asset_migration
from tests.oracle import assert_same


def _rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _fold(s):
    if s is None:
        return ""
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^A-Za-z0-9_ \t\n\r\x0b\x0c]", "", s)
    return re.sub(r"[ \t\n\r\x0b\x0c]+", " ", s).strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_names_match_python_fold(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["id_item"]: r["normalized"] for r in TX.normalized_item_names(spark, base).collect()}
    want = {r["id_item"]: _fold(r["nomb_item"]) for r in _rows(base, "item_master")}
    assert got == want


def test_normalize_examples(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("  Niño,  Nº 5_a ",), ("ß",), (None,), ("D'ARCO",)], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["Nino No 5_a", "", "", "DARCO"]
    again = df.select(normalize_text(normalize_text(F.col("s")))).collect()
    assert [r[0] for r in again] == got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_literals(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(TX.item_sql_literals(spark, base), TX.ITEM_SQL_LITERALS_SQL, base)


def test_uuids_are_v4_and_unique(spark, data_root):
    rows = TX.item_uuid_tagging(spark, f"{data_root}/sf0.01").collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len(rows) == 3000 and all(pattern.match(r["uuid"]) for r in rows)
    assert len({r["uuid"] for r in rows}) == len(rows)


def test_stemmer_examples():
    for word, stem in [("capacidad", "capac"), ("característica", "caracterist"),
                       ("canción", "cancion"), ("cambios", "cambi"), ("tornillos", "tornill"),
                       ("rápidamente", "rapid"), ("chicas", "chic"), ("cabezas", "cabez")]:
        assert spanish_stem(word) == stem
    assert word_lexeme("de") is None and word_lexeme("2024") == "2024"
    assert text_lexemes("Tornillos de ACERO") == ["tornill", "acer"]


def _brute_postings(families):
    out = {}
    for f in families:
        text = (f["codigo_familia"] or "") + " " + (f["nombre_familia"] or "")
        import regex
        for pos, w in enumerate(regex.findall(r"[\p{L}\p{Nd}]+", text), start=1):
            lex = word_lexeme(w.lower())
            if lex is not None:
                out.setdefault((f["id_familia"], lex), []).append(pos)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_index_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r["id_familia"], r["lexeme"]): r["positions"]
           for r in SE.family_search_index(spark, base).collect()}
    assert got == _brute_postings(_rows(base, "item_familia"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_equals_index_over_final_families(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    from jerarca.operators.audit import distinct_changes
    from jerarca.sources.tables import read_table
    families = read_table(spark, base, "item_familia")
    after, _ = SE.families_after_feed(families, distinct_changes(read_table(spark, base, "catalog_changes")))
    want = {(r["id_familia"], r["lexeme"]): r["positions"]
            for r in SE.family_postings(after).collect()}
    got = {(r["id_familia"], r["lexeme"]): r["positions"]
           for r in SE.search_vector_refresh(spark, base).collect()}
    assert got == want and got


def test_term_search_matches_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    families = _rows(base, "item_familia")
    post = _brute_postings(families)
    want = {f["id_familia"] for f in families
            if all((f["id_familia"], lx) in post for lx in ("tornill", "acer"))}
    got = {r["id_familia"] for r in SE.family_term_search(spark, base).collect()}
    assert got == want
    assert SE.family_term_search(spark, base, ("de", "la")).count() == 0


def _lit(v, kind):
    if v is None:
        return "NULL"
    if kind == "timestamp":
        v = v.strftime("%Y-%m-%d")
    return "'" + str(v).replace("'", "''") + "'"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_export_matches_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    items = sorted(_rows(base, "item_master"), key=lambda r: r["id_item"])
    got = {r["batch_no"]: (r["rows"], r["statement"]) for r in EX.item_insert_export(spark, base).collect()}
    head = "INSERT INTO catalogo.item (id_item, cod_item, nomb_item, id_familia) VALUES\n"
    for b in range(0, len(items), 1000):
        chunk = items[b:b + 1000]
        body = ",\n".join("(" + ", ".join(_lit(r[c], "x") for c in ("id_item", "cod_item", "nomb_item",
                                                                      "id_familia")) + ")"
                          for r in chunk)
        assert got[b // 1000 + 1] == (len(chunk), head + body + ";")
    assert len(got) == (len(items) + 999) // 1000


def _csv(v, kind):
    if v is None:
        return ""
    if kind == "timestamp":
        v = v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    v = str(v)
    if v == "" or any(ch in v for ch in ',"\r\n') or v.startswith(" ") or v.endswith(" "):
        return '"' + v.replace('"', '""') + '"'
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_export_matches_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    items = sorted(_rows(base, "item_master"), key=lambda r: r["id_item"])
    cols = ["id_item", "cod_item", "nomb_item", "id_familia", "sys_fech_registro"]
    names = ",".join(cols)
    want = ["BEGIN;", "", f"COPY catalogo.item ({names}) FROM STDIN WITH CSV HEADER;", names]
    want += [",".join(_csv(r[c], "timestamp" if c == "sys_fech_registro" else "x") for c in cols)
             for r in items]
    want += ["\\.", "", "COMMIT;"]
    got = sorted((r["line_no"], r["line"]) for r in EX.item_copy_export(spark, base).collect())
    assert got == list(enumerate(want, start=1))


def test_asset_restore_script_matches_python(spark, data_root):
    base = f"{data_root}/odd"
    assets = asset_migration(spark, base)
    names = ",".join(assets.columns)
    reset = ("SELECT setval(pg_get_serial_sequence('catalogo.patrimonio_bien', 'id_patrimonio_bien'), "
             "(SELECT COALESCE(MAX(id_patrimonio_bien), 1) FROM catalogo.patrimonio_bien), TRUE);")
    want = ["BEGIN;", "", reset, "", f"COPY catalogo.patrimonio_bien ({names}) FROM STDIN WITH CSV HEADER;", names]
    want += [",".join(_csv(r[c], "timestamp" if c == "fecha_registro" else "x") for c in assets.columns)
             for r in sorted(assets.collect(), key=lambda r: r["id_patrimonio_bien"])]
    want += ["\\.", "", "COMMIT;", "", reset]
    got = sorted((r["line_no"], r["line"]) for r in EX.asset_restore_script(spark, base).collect())
    assert len(got) > 11 and got == list(enumerate(want, start=1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(EX.dimension_seed_export, EX.DIMENSION_SEED_EXPORT_SQL),
                                     (EX.seed_rows_scan, EX.SEED_ROWS_SCAN_SQL)],
                         ids=["dimension_seed_export", "seed_rows_scan"])
def test_seeds_match_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)


def test_every_character_folds_as_python_does(spark):
    chars = [chr(point) for point in range(1, 0x110000) if not 0xD800 <= point < 0xE000]
    rows = [("x" + "y".join(chars[at:at + 50]) + "z",) for at in range(0, len(chars), 50)]
    names = spark.createDataFrame(rows, "name string").select("name", normalize_text("name").alias("folded"))
    assert "EvalPython" not in names._jdf.queryExecution().optimizedPlan().toString()
    assert all(row["folded"] == _fold(row["name"]) for row in names.collect())
