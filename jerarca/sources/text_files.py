"""Text sinks: one record per line, and one exact text without a final newline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_sink(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one UTF-8 line per row of a single text column into the new folder ``path``."""
    col = column or df.columns[0]
    df.select(col).write.mode("errorifexists").text(path)


def _full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark itself would use for it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    uri = system.makeQualified(file).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def write_joined_text(chunks: DataFrame, path: str, order_col: str = "chunk",
                      text_col: str = "text", sep: str = ",") -> None:
    """Write the chunk texts joined by ``sep`` as one file with no final newline.

    Spark's text writer ends every record with a line separator, so one task
    writes the file through a file-system stream (local, HDFS or object-store
    paths), reading the chunks in order one at a time; the driver sees no data.
    The file must not exist yet; a retried task rewrites its own partial file.
    """
    uri = _full_uri(chunks.sparkSession, path)

    def write(rows):
        from pyarrow import fs
        from pyspark import TaskContext
        filesystem, file_path = fs.FileSystem.from_uri(uri)
        parent = file_path.rsplit("/", 1)[0]
        if parent:
            filesystem.create_dir(parent, recursive=True)
        exists = filesystem.get_file_info(file_path).type != fs.FileType.NotFound
        # A retried task may find the partial file of its own first attempt and
        # replace it; any other existing file is left alone.
        if exists and TaskContext.get().attemptNumber() == 0:
            raise FileExistsError(file_path)
        with filesystem.open_output_stream(file_path) as out:
            for i, row in enumerate(rows):
                if i:
                    out.write(sep.encode("utf-8"))
                out.write(row[text_col].encode("utf-8"))

    (chunks.where(chunks[text_col] != "").select(order_col, text_col)
     .repartition(1).sortWithinPartitions(order_col)
     .foreachPartition(write))
