"""Load-file exports: batched INSERT statements, COPY payloads and dimension seeds,
and the reader that turns seed statements back into a table.

Rows are numbered in key order with the distributed gap-free numbering, so a
batch or line number never needs a single-task window; each batch holds a
bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.functions.values import csv_field, quote_sql_text, sql_literal
from jerarca.operators.keys import assign_surrogate_keys


def insert_statements(df: DataFrame, table: str, columns: Sequence[tuple[str, str]],
                      order_col: str, batch_rows: int = 1000) -> DataFrame:
    """One multi-row INSERT per batch of ``batch_rows`` rows in ``order_col`` order.

    ``columns`` gives (name, type) pairs in output order; values are SQL
    literals. Returns batch_no, rows and statement.
    """
    header = f"INSERT INTO {table} ({', '.join(c for c, _ in columns)}) VALUES"
    values = F.concat(F.lit("("), F.concat_ws(", ", *[sql_literal(c, t) for c, t in columns]),
                      F.lit(")"))
    numbered = assign_surrogate_keys(df.select(order_col, values.alias("_tuple")),
                                     [order_col], "_rn", start=0)
    batch = (F.floor(F.col("_rn") / F.lit(batch_rows)) + 1).cast("int")
    ordered = F.sort_array(F.collect_list(F.struct("_rn", "_tuple")))
    return (numbered.groupBy(batch.alias("batch_no"))
            .agg(F.count(F.lit(1)).cast("int").alias("rows"),
                 F.array_join(F.transform(ordered, lambda x: x["_tuple"]), ",\n").alias("_body"))
            .select("batch_no", "rows",
                    F.concat(F.lit(header + "\n"), F.col("_body"), F.lit(";")).alias("statement")))


def sequence_reset(table: str, key: str) -> str:
    """The statement that sets the sequence behind ``key`` to its highest value in ``table``."""
    return (f"SELECT setval(pg_get_serial_sequence('{table}', '{key}'), "
            f"(SELECT COALESCE(MAX({key}), 1) FROM {table}), TRUE);")


def copy_payload(df: DataFrame, table: str, columns: Sequence[tuple[str, str]],
                 order_col: str, reset_sequence: bool = False) -> DataFrame:
    """A COPY ... FROM STDIN WITH CSV HEADER payload, one row per line (line_no, line).

    Rows come in ``order_col`` order; an empty input gives no lines. With
    ``reset_sequence`` the key's sequence is set before the load and after it.
    """
    names = ",".join(c for c, _ in columns)
    body = F.concat_ws(",", *[csv_field(c, t) for c, t in columns])
    reset = [sequence_reset(table, order_col)] if reset_sequence else []
    head_lines = ["BEGIN;", "", *[line for r in reset for line in (r, "")],
                  f"COPY {table} ({names}) FROM STDIN WITH CSV HEADER;", names]
    tail_lines = ["\\.", "", "COMMIT;", *[line for r in reset for line in ("", r)]]
    first = len(head_lines) + 1
    numbered = assign_surrogate_keys(df.select(order_col, body.alias("line")), [order_col],
                                     "line_no", start=first)
    rows = numbered.select("line_no", "line")
    size = df.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    frame = size.select(F.explode(F.array(
        *[F.struct(F.lit(i + 1).cast("long").alias("line_no"), F.lit(t).alias("line"))
          for i, t in enumerate(head_lines)],
        *[F.struct((F.col("_n") + first + i).cast("long").alias("line_no"), F.lit(t).alias("line"))
          for i, t in enumerate(tail_lines)])).alias("_l")).select("_l.*")
    return frame.unionByName(rows)


# Seed statement shapes of the three dimension tables: header columns and the
# (column, kind) of each tuple value after the DEFAULT key; kind "text" is
# quoted, "ref" is a bare parent id. The separators reproduce the seed files.
SEED_LAYOUTS = {
    "item_grupo": ("(id_grupo, codigo_grupo,descripcion_grupo,tipo,tipo_bien)",
                   [("codigo_grupo", "text"), ("descripcion_grupo", "text"), ("tipo", "text"),
                    ("tipo_bien", "text")], [", ", ", ", ", ", ", "], "id_grupo"),
    "item_clase": ("(id_clase, codigo_clase,nombre_clase,id_grupo)",
                   [("codigo_clase", "text"), ("nombre_clase", "text"), ("id_grupo", "ref")],
                   [", ", ", ", ", "], "id_clase"),
    "item_familia": ("(id_familia, codigo_familia,secuencia_familia,nombre_familia,id_clase)",
                     [("codigo_familia", "text"), ("secuencia_familia", "text"),
                      ("nombre_familia", "text"), ("id_clase", "ref")], [", ", ",", ", ", ","],
                     "id_familia"),
}


def _seed_value(c: str, kind: str) -> F.Column:
    if kind == "text":
        return F.when(F.col(c).isNull(), F.lit("NULL")).otherwise(quote_sql_text(F.col(c)))
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def seed_lines(dim: DataFrame, table: str, schema: str = "catalogo") -> DataFrame:
    """Seed lines of one dimension: (table_name, line_no, line), rows in id order."""
    header_cols, values, seps, key = SEED_LAYOUTS[table]
    parts = [F.lit(" (DEFAULT")]
    for (c, kind), sep in zip(values, seps):
        parts += [F.lit(sep), _seed_value(c, kind)]
    tuple_text = F.concat(*parts, F.lit(")"))
    numbered = assign_surrogate_keys(dim.select(key, tuple_text.alias("_t")), [key], "_rn", start=2)
    last = dim.agg(F.max(key).alias("_last"))
    rows = numbered.join(last, numbered[key] == F.col("_last"), "left").select(
        F.lit(table).alias("table_name"), F.col("_rn").cast("int").alias("line_no"),
        F.concat("_t", F.when(F.col("_last").isNotNull(), F.lit(";")).otherwise(F.lit(",")))
        .alias("line"))
    header = (dim.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
              .select(F.lit(table).alias("table_name"), F.lit(1).alias("line_no"),
                      F.lit(f"INSERT INTO {schema}.{table} {header_cols} VALUES").alias("line")))
    return header.unionByName(rows)


# One value inside a seed tuple: a quoted text with doubled quotes, NULL, an integer or DEFAULT.
_SEED_TOKEN = r"('[^']*+(?:''[^']*+)*+'|NULL|-?[0-9]+|DEFAULT)"


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Turn seed tuple lines back into rows; headers and other lines are ignored.

    ``lines`` has table_name, line_no and line. DEFAULT ids become the tuple's
    position within its table (1 for the first tuple).
    """
    tuples = lines.where(F.col("line").rlike(r"(?s)^\s*\(.*\)[,;]?\s*$"))
    tokens = tuples.withColumn("_tok", F.regexp_extract_all("line", F.lit(_SEED_TOKEN), 1))

    def value(i):
        t = F.get(F.col("_tok"), i)
        unquoted = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit("''"), F.lit("'"))
        return (F.when(t == F.lit("NULL"), F.lit(None).cast("string"))
                .when(t.startswith("'"), unquoted).otherwise(t))

    numbered = assign_surrogate_keys(tokens.select("table_name", "line_no", "_tok"),
                                     ["table_name", "line_no"], "_rn", start=1)
    first = numbered.groupBy(F.col("table_name").alias("_tn")).agg(F.min("_rn").alias("_first"))
    numbered = numbered.join(first, numbered["table_name"] == F.col("_tn"))
    position = (F.col("_rn") - F.col("_first") + 1).cast("int")
    explicit = value(0).try_cast("int")
    ident = F.coalesce(explicit, position)
    is_g = F.col("table_name") == F.lit("item_grupo")
    is_f = F.col("table_name") == F.lit("item_familia")
    return numbered.select(
        "table_name", ident.alias("id"),
        value(1).alias("codigo"),
        F.when(is_f, value(3)).otherwise(value(2)).alias("nombre"),
        F.when(is_f, value(2)).alias("secuencia"),
        F.when(is_g, value(3)).alias("tipo"),
        F.when(is_g, value(4)).alias("tipo_bien"),
        F.when(is_g, F.lit(None)).when(is_f, value(4)).otherwise(value(3)).cast("int").alias("parent_id"))


def read_seed_files(spark, path: str, table: str) -> DataFrame:
    """Seed statement lines of one table from text files, as (table_name, line_no, line).

    Lines are numbered in file order with the distributed numbering; pass them
    to :func:`parse_seed_lines`.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"),
                                       F.monotonically_increasing_id().alias("_pos"))
    numbered = assign_surrogate_keys(raw, ["_pos"], "line_no", start=1)
    return numbered.select(F.lit(table).alias("table_name"), F.col("line_no").cast("int"), "line")
