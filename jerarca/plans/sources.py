"""Source jobs: parsing catalog extracts and quarantining their bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.plans.catalog import write_dimensions
from jerarca.runtime import CountedTables, run_dir, write_table
from jerarca.sources import catalog_text as CT
from jerarca.sources.catalog_records import catalog_records
from jerarca.sources.tables import CATALOG_COLUMNS, read_table


def catalog_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog lines parsed into the header's text columns; bad lines quarantined."""
    lines = read_table(spark, base_dir, "catalog_lines")
    out = run_dir(spark, "catalog_csv_scan")
    write_table(CT.bad_lines(lines), f"{out}/bad_lines")
    return CT.parse_catalog_lines(lines)


def catalog_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog lines with more fields than the header, written to a quarantine table."""
    lines = read_table(spark, base_dir, "catalog_lines")
    return write_table(CT.bad_lines(lines), f"{run_dir(spark, 'catalog_bad_lines')}/bad_lines")


def import_catalog(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the three dimensions of a raw catalog file, given as ``line_no`` and ``line``.

    Quoted fields may run over several lines. Records with more fields than the header
    go to the table ``bad_records`` with the number of their first line. So does a record
    whose last quote is never closed, without its text, as that is the rest of the file.
    The table ``row_counts`` tells how many rows each written table has.
    """
    spark, tables = lines.sparkSession, CountedTables(lines.sparkSession, out_dir)
    records, unclosed = catalog_records(lines)
    records = tables.write(records, "records")
    columns = CT.header_line(records)[1] or CATALOG_COLUMNS
    never_closed = spark.createDataFrame([] if unclosed is None else [(unclosed, None, None)],
                                         "line_no long, line string, fields int")
    tables.write(CT.bad_lines(records, columns).unionByName(never_closed), "bad_records")
    dimensions = write_dimensions(CT.parse_catalog_lines(records, columns), tables)
    tables.report()
    return dimensions


def catalog_file_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group, class and family tables of the raw catalog file, one below the other."""
    groups, classes, families = import_catalog(read_table(spark, base_dir, "catalog_lines"),
                                               run_dir(spark, "catalog_file_import"))
    columns = {"table_name": "string", "id": "int", "codigo": "string", "nombre": "string", "secuencia": "string",
               "tipo": "string", "tipo_bien": "string", "parent_id": "int"}
    parts = [
        groups.select(F.lit("item_grupo").alias("table_name"), F.col("id_grupo").alias("id"),
                      F.col("codigo_grupo").alias("codigo"), F.col("descripcion_grupo").alias("nombre"), "tipo", "tipo_bien"),
        classes.select(F.lit("item_clase").alias("table_name"), F.col("id_clase").alias("id"),
                       F.col("codigo_clase").alias("codigo"), F.col("nombre_clase").alias("nombre"),
                       F.col("id_grupo").alias("parent_id")),
        families.select(F.lit("item_familia").alias("table_name"), F.col("id_familia").alias("id"),
                        F.col("codigo_familia").alias("codigo"), F.col("nombre_familia").alias("nombre"),
                        F.col("secuencia_familia").alias("secuencia"), F.col("id_clase").alias("parent_id"))]
    whole = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return whole.select(*[F.col(name).cast(kind) for name, kind in columns.items()])
