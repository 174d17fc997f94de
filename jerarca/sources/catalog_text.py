"""Reading semicolon-separated catalog extracts.

Lines are split on ';' outside double quotes with one regular expression per
line (JVM-side, inside whole-stage codegen). The first line names the columns;
short lines are padded with NULL, lines with more fields than the header are
quarantined, and missing-value tokens become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.functions.values import null_if_missing

# One field: an optional double-quoted part (quotes doubled inside, ';' allowed)
# followed by anything up to the next ';'. Without a closing quote, the quoted part
# reaches to the end of the line. A field starts at the line start or right after a
# ';'. The possessive repeats keep long fields from filling the stack.
_QUOTED_TEXT = r'"([^"]*+(?:""[^"]*+)*+)'
_REST_OF_FIELD = r'((?:"[^"]*+(?:""[^"]*+)*+(?:"|$))?+[^;]*+)'
_FIELD = r'(?<=^|;)' + _REST_OF_FIELD
_QUOTED_FIELD = r'(?s)^' + _QUOTED_TEXT + r'(?:"(.*)$|$)'


def split_fields(line) -> F.Column:
    """The raw fields of a ';'-separated line, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def unquote(field: F.Column) -> F.Column:
    """A field with its quoted part unwrapped: quotes dropped, '""' read as '"', and
    any text after the closing quote kept."""
    pattern = _QUOTED_FIELD
    inner = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(field, pattern, 2)
    return F.when(field.rlike(pattern), F.concat(inner, rest)).otherwise(field)


def read_latin1_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of Latin-1 text files, numbered in file order.

    Each line is read whole as one CSV column (no separator, quote or escape
    can occur), decoded from ISO-8859-1.
    """
    raw = (spark.read.option("encoding", "ISO-8859-1").option("sep", "\u0000")
           .option("quote", "\u0000").option("escape", "\u0000").option("header", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .schema("line string").csv(path))
    return raw.select(F.monotonically_increasing_id().alias("line_no"),
                      F.coalesce("line", F.lit("")).alias("line"))


def header_line(lines: DataFrame) -> tuple[int | None, list[str]]:
    """line_no and column names of the line with the lowest line_no.

    A top-1 over the lines: only the header row reaches the driver.
    """
    first = lines.orderBy("line_no").select("line_no", "line").first()
    if first is None:
        return None, []
    names = [_python_unquote(f) for f in _python_split(first["line"])]
    return first["line_no"], names


def _python_split(line: str) -> list[str]:
    import re
    return re.findall(r'(?:(?<=^)|(?<=;))' + _REST_OF_FIELD, line)


def _python_unquote(field: str) -> str:
    import re
    m = re.match(_QUOTED_FIELD, field)
    return m.group(1).replace('""', '"') + (m.group(2) or "") if m else field


def _body(lines: DataFrame, header_no: int | None) -> DataFrame:
    body = lines if header_no is None else lines.where(F.col("line_no") != F.lit(header_no))
    return body.withColumn("_fields", split_fields("line"))


def parse_catalog_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Catalog rows: line_no plus one text column per header field.

    Empty lines are skipped, short lines padded with NULL, longer lines left
    out (see :func:`bad_lines`); missing-value tokens become NULL.
    """
    header_no, names = header_line(lines)
    columns = columns or names
    body = _body(lines, header_no).where((F.col("line") != F.lit(""))
                                         & (F.size("_fields") <= len(columns)))
    return body.select(
        F.col("line_no").cast("long").alias("line_no"),
        *[null_if_missing(unquote(F.get(F.col("_fields"), i))).alias(c) for i, c in enumerate(columns)])


def bad_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-header lines with more fields than the header: line_no, raw line, field count."""
    header_no, names = header_line(lines)
    columns = columns or names
    body = _body(lines, header_no).where(F.size("_fields") > len(columns))
    return body.select(F.col("line_no").cast("long").alias("line_no"), "line",
                       F.size("_fields").cast("int").alias("fields"))
