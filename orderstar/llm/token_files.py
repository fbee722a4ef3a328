"""Document lengths in flat token files that carry no index.

A token file is a row of fixed-width ids in which a separator id ends each document.
Files are read in blocks by byte range, in parallel; each block finds its separators with
one vectorised comparison. A document may span blocks, so an exclusive prefix scan over
the blocks of a file gives each block the last separator and the number of documents
before it. The scan has two levels (stretches of blocks, then blocks within a stretch), so
one very large file is not gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table

BLOCK_TOKENS = 1 << 20
STRETCH = 1000
BLOCKS_PER_TASK = 8


def _scan(separator: int, id_type: str, block_tokens: int):
    width = np.dtype(id_type).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", row["file"]))
                first, total = row["block"] * block_tokens, row["length"] // width
                with store.open_input_file(path) as f:
                    data = f.read_at(min(block_tokens, total - first) * width, first * width)
                ids = np.frombuffer(data, id_type)
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == total and ids[-1] != separator:
                    ends = np.append(ends, total)  # the file's last document has no separator
                yield pa.RecordBatch.from_pydict({
                    "file": [row["file"]], "block": pa.array([row["block"]], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64()))})
    return scan


def document_lengths(spark: SparkSession, folder: str, separator: int, id_type: str = "<u4",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``folder``: ``file``, ``doc_index``
    (from 0), ``first_token`` and ``n_tokens``, the separator not counted.

    Two separators in a row enclose a document of no tokens. Ids after the last separator
    form a document. Empty files have no documents, and bytes beyond the last whole id
    are ignored. The files must be in a store that pyarrow opens (local or shared folders,
    HDFS, S3, GCS).
    """
    width = np.dtype(id_type).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(folder)
             .select(F.col("path").alias("file"), "length").where(F.col("length") >= width))
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    tasks = -(-blocks.count() // BLOCKS_PER_TASK)
    found = stage_table(
        blocks.repartition(max(tasks, 1), "file", "block")
        .mapInArrow(_scan(separator, id_type, block_tokens), "file string, block long, ends array<long>")
        .withColumns({"stretch": F.floor(F.col("block") / STRETCH), "n": F.size("ends"),
                      "last_end": F.try_element_at("ends", F.lit(-1))}), "separators")

    def before(df: DataFrame, order: str, *by: str) -> DataFrame:
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({"end_before": F.max("last_end").over(earlier),
                               "docs_before": F.coalesce(F.sum("n").over(earlier), F.lit(0))})

    stretches = before(found.groupBy("file", "stretch").agg(F.max("last_end").alias("last_end"),
                                                            F.sum("n").alias("n")), "stretch", "file")
    stretches = stretches.select("file", "stretch", F.col("end_before").alias("stretch_end"),
                                 F.col("docs_before").alias("stretch_docs"))
    stitched = before(found, "block", "file", "stretch").join(stretches, ["file", "stretch"])
    previous = F.coalesce("end_before", "stretch_end", F.lit(-1))
    docs = stitched.select("file", (F.col("docs_before") + F.col("stretch_docs")).alias("docs_before"),
                           F.concat(F.array(previous), "ends").alias("bounds"), F.posexplode("ends").alias("k", "end"))
    start = F.get("bounds", F.col("k")) + 1
    return docs.select("file", (F.col("docs_before") + F.col("k")).alias("doc_index"),
                       start.alias("first_token"), (F.col("end") - start).alias("n_tokens"))
