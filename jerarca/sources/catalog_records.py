"""Catalog records whose quoted fields run over several lines.

Whether a line starts inside quotes depends on all lines before it. Each line only
keeps, switches or fixes that state, so the file is cut into stretches of lines that
are scanned side by side, and the state is then carried from stretch to stretch. One
large file is read in parallel, and lines that are records of their own stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jerarca.operators.ordered import nearest_earlier, segment_width

# Fields that end on their line, then one whose opening quote does not.
_OPEN_AT_END = (r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^;]*+|(?!")[^;]*+);)*+'
                r'"[^"]*+(?:""[^"]*+)*+\z')


def _ends_inside(line: Column) -> Column:
    """Whether a line that starts outside quotes ends inside them."""
    return line.rlike(_OPEN_AT_END)


def lines_with_state(lines: DataFrame, width: int) -> DataFrame:
    """``line_no, line`` with ``inside`` and ``open``: whether the line starts and ends inside quotes."""
    plain, quoted = _ends_inside(F.col("line")), _ends_inside(F.concat(F.lit('"'), F.col("line")))
    # The state after a line: fixed by it, or the opposite of before, or the same.
    rows = lines.select("line_no", "line", F.floor(F.col("line_no") / width).alias("_part"),
                        plain.alias("_plain"), quoted.alias("_quoted"))
    so_far = Window.partitionBy("_part").orderBy("line_no")
    rows = rows.withColumn("_turns", F.sum((F.col("_plain") & ~F.col("_quoted")).cast("int")).over(so_far))
    fixed = F.when(F.col("_plain") == F.col("_quoted"), F.struct(F.col("_plain").alias("state"), "_turns"))
    rows = rows.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(so_far))
    rows = rows.select("line_no", "line", "_part", F.col("_fixed.state").alias("_state"),
                       ((F.col("_turns") - F.coalesce("_fixed._turns", F.lit(0))) % 2 == 1).alias("_turned"))
    # A few thousand stretches at most, each with how it ends.
    ends = rows.groupBy("_part").agg(F.max_by(F.struct("_state", "_turned"), "line_no").alias("end"))
    state, starts = False, []
    for part, (fixed_state, turned) in sorted(map(tuple, ends.collect())):
        starts.append((part, state))
        state = (state if fixed_state is None else fixed_state) != turned
    starts = lines.sparkSession.createDataFrame(starts, "_part long, _start boolean")
    after = F.coalesce("_state", "_start") != F.col("_turned")
    known = rows.join(F.broadcast(starts), "_part").withColumn("open", after)
    return known.select("line_no", "line", F.coalesce(F.lag("open").over(so_far), "_start").alias("inside"), "open")


def catalog_records(lines: DataFrame) -> tuple[DataFrame, int | None]:
    """Records as ``line_no`` (of their first line) and ``line``, their lines joined by line feeds.

    A record ends at a line break outside quotes. The second value is the first line
    of a record whose last quote is never closed, which is left out: it runs to the
    end of the file.
    """
    width = segment_width(lines, "line_no")
    known = lines_with_state(lines, width)
    single = known.where(~F.col("inside") & ~F.col("open")).select("line_no", "line")
    several = known.where(F.col("inside") | F.col("open")).withColumn("_file", F.lit(0))
    first = F.when(~F.col("inside"), F.col("line_no"))
    several = nearest_earlier(several, "_file", "line_no", first, "_before", width).withColumn(
        "first", F.coalesce(first, "_before"))
    last = several.orderBy(F.col("line_no").desc()).select("first", "open").first()
    unclosed = last["first"] if last is not None and last["open"] else None
    if unclosed is not None:
        several = several.where(F.col("first") != unclosed)
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = several.groupBy(F.col("first").alias("line_no")).agg(F.array_join(parts["line"], "\n").alias("line"))
    return single.unionByName(joined), unclosed
