"""Merging the small files of a streamed bronze layer, while the stream goes on.

The stream's own folder and its log of files are never touched. Merged files lie
in a folder beside it, with a list of the files that they stand for. That list
grows by one file at the very end of a run, so readers see a date's old files or
its new ones, and a run that fails leaves everything as it was. Old files stay on
disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.plans.common import stored

#: Files that were merged: by which run, their date and short name, and the size in MB that was aimed at.
MERGED = "run string, event_date date, file string, target_mb double"
FILE = ("_metadata.file_path", "_metadata.file_size", "_metadata.row_index")


def short_name(path: str) -> str:
    """A data file's folder and name, which no other file of the layer shares."""
    return "/".join(path.split("/")[-2:])


def merged_list(spark: SparkSession, path: str) -> DataFrame:
    """The list of merged files of the layer at ``path``."""
    spark.createDataFrame([], MERGED).write.mode("ignore").parquet(f"{path}-merged/list")
    return spark.read.schema(MERGED).parquet(f"{path}-merged/list")


def layer_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files that make up the layer now, by the folder that holds them: the stream's, and those of each merging run."""
    listed = merged_list(spark, path).select("run", "file").collect()
    old = {r.file for r in listed}
    folders = [path, *sorted({f"{path}-merged/{r.run}" for r in listed})]
    found = {f: spark.read.schema(schemas.BRONZE_SCHEMA).parquet(f).inputFiles() for f in folders}
    return {folder: [f for f in files if short_name(f) not in old] for folder, files in found.items()}


def read_files(spark: SparkSession, files: dict[str, list[str]], *more: str) -> DataFrame:
    """The bronze rows of these files, and on request (``FILE``) where each row is stored."""
    rows = spark.createDataFrame([], schemas.BRONZE_SCHEMA).select(*schemas.BRONZE_FIELDS)
    if more:
        rows = rows.withColumns({"file_path": F.lit(""), "file_size": F.lit(0).cast("long"), "row_index": F.lit(0).cast("long")})
    for folder, paths in files.items():
        if paths:
            part = spark.read.schema(schemas.BRONZE_SCHEMA).option("basePath", folder).parquet(*paths)
            rows = rows.union(part.select(*schemas.BRONZE_FIELDS, *more))
    return rows


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The bronze layer that a stream writes at ``path``, from merged files where there are any."""
    return read_files(spark, layer_files(spark, path))


def files_by_date(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Rows, files and bytes per event date. This reads no column of the data."""
    each = read_files(spark, files, *FILE).groupBy("event_date", "file_path").agg(F.count("*").alias("rows"), F.first("file_size").alias("size"))
    return each.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_bronze(spark: SparkSession, path: str, target_mb: float = 128) -> DataFrame:
    """Merge the files of the bronze layer at ``path`` into as few per event date as ``target_mb`` allows.

    Only dates with more files than they need are rewritten, and a date without new
    files only if ``target_mb`` has grown since. Read the layer with
    :func:`read_compacted`; the stream may go on appending. Returns per date its
    rows, and its files before and after.
    """
    files = layer_files(spark, path)
    before = stored(files_by_date(spark, files), "files-before")
    streamed = {short_name(f).split("/")[0] for f in files[path]}
    settled = {r.event_date: r.target for r in merged_list(spark, path).groupBy("event_date").agg(F.max("target_mb").alias("target")).collect()}
    due, files_due = [], 0  # one entry per calendar day at most
    for r in before.collect():
        wanted = max(1, -(-r.bytes // int(target_mb * (1 << 20))))
        folder = f"event_date={r.event_date or '__HIVE_DEFAULT_PARTITION__'}"
        if r.files > wanted and (folder in streamed or target_mb > settled.get(r.event_date, 0)):
            due.append((r.event_date, folder, wanted, files_due))
            files_due += wanted
    if due:
        folders = {folder for _, folder, _, _ in due}
        old = {base: [f for f in paths if short_name(f).split("/")[0] in folders] for base, paths in files.items()}
        run = f"run-{uuid.uuid4().hex[:12]}"
        parts = spark.createDataFrame([(d, n, first) for d, _, n, first in due], "due date, wanted long, first long")
        rows = read_files(spark, old, *FILE).join(F.broadcast(parts), F.col("event_date").eqNullSafe(F.col("due")))
        # One task for each new file, so that none has to read several large ones.
        part = (F.col("first") + F.pmod(F.xxhash64("file_path", "row_index"), "wanted")).cast("int")
        spread = rows.select(*schemas.BRONZE_FIELDS, part.alias("part")).repartitionById(files_due, "part").drop("part")
        spread.write.partitionBy("event_date").parquet(f"{path}-merged/{run}")
        dates = {folder: d for d, folder, _, _ in due}
        names = [short_name(f) for paths in old.values() for f in paths]
        listed = [(run, dates[n.split("/")[0]], n, float(target_mb)) for n in names]
        spark.createDataFrame(listed, MERGED).coalesce(1).write.mode("append").parquet(f"{path}-merged/list")
    after = files_by_date(spark, layer_files(spark, path)).select("event_date", "rows", F.col("files").alias("files_after"))
    counts = before.select(F.col("event_date").alias("date"), F.col("files").alias("files_before"))
    both = after.join(counts, F.col("event_date").eqNullSafe(F.col("date")))
    return both.select("event_date", "rows", "files_before", "files_after")
