"""Read and write raw files as a *line table*, with one (line_id, file_name, line_no, line) row per line.

Lines end with LF or CRLF, and `line` excludes the terminator. Any other CR is preserved as part of the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize

LF, CRLF = "\n", "\r\n"


def read_line_table(spark: SparkSession, path: str, line_sep: str = LF) -> DataFrame:
    """Read every text file under a directory, numbering each file's lines from 1.

    Large files are still read in parallel. Each task numbers the lines of its own block, and only the
    per-block line counts are combined to compute the offsets.
    """
    lines = materialize(
        _read_text(spark.read, path, line_sep).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )
    blocks_df = lines.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.min("line_id").alias("first_id")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    offsets_df = blocks_df.select(
        "file_name", "block", (lines_before - col("first_id") + 1).alias("shift")
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    return lookup_join(lines, offsets_df, ["file_name", "block"]).select(
        "line_id", "file_name", line_no, "line"
    )


def read_data_lines(
    spark: SparkSession, path: str, line_sep: str = LF, streaming: bool = False
) -> DataFrame:
    """Read non-empty, non-header lines as (`file_name`, `line`), in batch or streaming mode, without a shuffle.

    When `line_sep` is CRLF, a bare LF is also preserved as part of the line.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    # The text source has no line numbers, but tasks read each block in order. Only one hash per line is sent to Python.
    is_block_start = differs_from_previous.asNondeterministic()(
        xxhash64("file_name", "block")
    )
    lines = _read_text(
        spark.readStream if streaming else spark.read, path, line_sep
    ).withColumn("opens", is_block_start)
    return lines.filter("NOT (opens AND block = 0) AND line <> ''").select(
        "file_name", "line"
    )


def write_line_files(lines: DataFrame, path: str, **folders: Column) -> None:
    """Write a line table to a new path, with one CRLF-delimited file per `file_name` partition.

    `folders` adds parent partition columns, which must be determined by the file name. A missing header is
    written as an empty line.
    """
    header = coalesce(F.min(when(col("line_no") == 1, col("line"))), lit("")).alias(
        "line"
    )
    df = lines.filter("line_no <> 1").unionByName(
        lines.groupBy("file_name").agg(header), allowMissingColumns=True
    )
    partition_cols = [*folders, "file_name"]
    partitioned_df = df.select(
        "*", *(value.alias(name) for name, value in folders.items())
    ).repartition("file_name")
    sorted_df = partitioned_df.sortWithinPartitions(
        *partition_cols, asc_nulls_first("line_no"), "line_id"
    )
    sorted_df.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
        path, lineSep=CRLF
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter(col("line_no") == 1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter((col("line_no") != 1) & (col("line") != ""))


def _read_text(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str
) -> DataFrame:
    line = col("value")
    if line_sep == LF:
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    text_df = reader.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", line
    ).toDF("file_name", "block", "line")
