"""Column functions for missing values, SQL and CSV literals, actors and JSON images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a catalog file uses for a missing value: the default missing-value
# tokens of the pandas CSV reader, which produced the catalog extracts.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_if_missing(c: Column | str) -> Column:
    """NULL when the text is one of :data:`MISSING_TOKENS`, else the text unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_missing_columns(df, cols):
    """Apply :func:`null_if_missing` to every column in ``cols`` of ``df``."""
    return df.withColumns({c: null_if_missing(c) for c in cols})


def quote_sql_text(c: Column) -> Column:
    """Single-quoted SQL text with embedded quotes doubled (no backslash escapes)."""
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def sql_literal(c: Column | str, data_type: str) -> Column:
    """Render a value as an SQL literal for generated load scripts.

    NULL gives ``NULL``; timestamps and dates give their ``'yyyy-MM-dd'`` date;
    booleans give ``'True'``/``'False'``; other values give their text in
    single quotes with ``'`` doubled.
    """
    c = F.col(c) if isinstance(c, str) else c
    if data_type in ("timestamp", "timestamp_ntz", "date"):
        text = F.date_format(c, "yyyy-MM-dd")
    elif data_type == "boolean":
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(quote_sql_text(text))


def csv_field(c: Column | str, data_type: str) -> Column:
    """Render one CSV field: NULL is empty; quote when needed, doubling quotes.

    A value is quoted when it is empty, holds a comma, a double quote or a line
    break, or starts or ends with a space. Timestamps print as
    ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the fraction is not zero.
    """
    c = F.col(c) if isinstance(c, str) else c
    if data_type in ("timestamp", "timestamp_ntz"):
        fraction_zero = F.date_format(c, "SSSSSS") == F.lit("000000")
        text = F.when(fraction_zero, F.date_format(c, "yyyy-MM-dd HH:mm:ss")) \
            .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    elif data_type == "boolean":
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = c.cast("string")
    needs_quotes = ((text == F.lit("")) | text.rlike('[,"\\r\\n]') | text.startswith(" ")
                    | text.endswith(" "))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull(), F.lit(""))
            .when(needs_quotes, quoted)
            .otherwise(text))


def resolve_actor(actor: Column | str, fallback: str) -> Column:
    """The application user, or ``fallback`` when it is NULL or empty."""
    actor = F.col(actor) if isinstance(actor, str) else actor
    return F.coalesce(F.nullif(actor, F.lit("")), F.lit(fallback))


def row_json(image: Column) -> Column:
    """Serialise a struct image as a JSON object that keeps NULL fields as ``null``."""
    return F.when(image.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(image, {"ignoreNullFields": "false"}))


def actor_id(actor: Column | str) -> Column:
    """The actor read as an integer user id, NULL when it is not one."""
    actor = F.col(actor) if isinstance(actor, str) else actor
    return actor.try_cast("int")
