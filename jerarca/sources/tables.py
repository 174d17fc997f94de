"""Reading the catalog's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten text columns of a flat catalog file, in file order.
CATALOG_COLUMNS = [
    "TIPO_BIEN", "TIPO_ITEM", "GRUPO_BIEN", "NOMBRE_GRUPO", "CLASE_BIEN",
    "NOMBRE_CLASE", "FAMILIA_BIEN", "NOMBRE_FAMILIA", "ITEM_BIEN", "NOMBRE_ITEM",
]

# The fifteen columns of a room image, in table order.
ROOM_COLUMNS = [
    "codigo", "nombre", "tipo", "id_patrimonio_area", "tipu_siga", "ubic_siga", "piso",
    "centro_costo_id", "etiqueta_nombre", "id_patrimonio_tipo_ambiente",
    "estado_patrimonio_ambiente", "id_responsable_ambiente", "id_persona_modificacion",
    "id_patrimonio_local",
]

ASSET_COLUMNS = [
    "id_patrimonio_bien", "id_item", "id_item_especifico", "correlativo",
    "correlativo_ordinal", "estado_patrimonio_bien", "codigo_patrimonial",
    "id_patrimonio_ambiente", "fecha_registro",
]

ITEM_COLUMNS = [
    "id_item", "cod_item", "nomb_item", "tipo_item", "proceso_item", "tipo_bien_pat",
    "id_item_clasificacion", "activo_item", "id_unidad_medida", "id_per_registra",
    "sys_fech_registro", "id_item_sup", "sys_fech_anulcion", "motivo_anulacion",
    "id_per_anula", "verificado", "temporal", "id_familia",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_catalog(spark: SparkSession, base_dir: str, name: str = "catalog_flat") -> DataFrame:
    """Read the flat catalog with missing-value tokens turned into NULL."""
    from jerarca.functions.values import null_missing_columns
    return null_missing_columns(read_table(spark, base_dir, name), CATALOG_COLUMNS)


def code_list_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                   code_col: str = "CODIGO_ITEM") -> DataFrame:
    """Read a list of item codes, keeping the codes as text (leading zeros intact).

    CSV files are read with a header and every column as text; other formats
    keep their own types except the code column, which is cast to text.
    """
    if fmt == "csv":
        df = (spark.read.option("header", "true").option("inferSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    return df.withColumn(code_col, df[code_col].cast("string"))


def annotated_list_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a code list with its resolved ids, without any index column."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("quoteAll", "false").csv(path)
    else:
        writer.format(fmt).save(path)


def sort_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sort ascending on several keys with NULLs last, text by code point."""
    from pyspark.sql import functions as F
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
