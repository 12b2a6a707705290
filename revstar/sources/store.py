"""A versioned table store: each load writes new folders, then commits.

Layout under a root folder::

    tables/<table>/b<batch>-<id>/             Parquet written by one load attempt
    tables/<table>/load=b<batch>-<id>/<part>/ the same for a table kept in parts (days, months, groups)
    tables/parts/b<batch>-<id>/               which folders hold each part after the load
    commits/b<batch>-<id>/                    JSON rows: batch_id, table, path

A load writes every table of its batch to fresh folders and only then
writes its commit record; readers resolve tables through the newest commit.
Output of an attempt that never committed is ignored, so an interrupted
load leaves the previous state intact and a restart simply tries again.
Nothing is overwritten.

A load writes only the parts that it changes. The index of parts names the folders of
all others where they are, and a table is read in one scan however many loads
wrote it. The index has an entry for each part, so the driver holds it as a dict:
days and months are bounded by the calendar, groups by their number.

A load adds its fact rows to the days that they fall on and leaves the files there as they are.
Readers see each key's newest row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..schemas import REPLACEABLE, REPLACED_AT, STORED

#: Folders of each part of a table, below the table's own folder.
Parts = dict[str, list[str]]

PARTS_SCHEMA = "table string, part string, folder string"
#: Name in a commit that hides all states before it.
ERASED = "earlier states erased"
COMMIT_SCHEMA = "batch_id bigint, table string, path string, committed_at timestamp"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()      # part folders that this object wrote

    # writing ---------------------------------------------------------------
    def new_path(self, table: str, batch: int) -> str:
        return f"{self.root}/tables/{table}/b{batch}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, table: str, batch: int, partition_by: str | None = None,
              cluster_by: str | None = None) -> str:
        """Write one table version to a fresh folder and return its path."""
        path = self.new_path(table, batch)
        write_table(df, path, partition_by, cluster_by)
        return path

    def commit(self, batch: int, paths: dict[str, str], parts: dict[str, Parts] | None = None) -> None:
        """Record that every table of ``batch`` is written; ``parts`` is the new index of all tables kept in parts."""
        if parts is not None:
            rows = [(table, part, folder) for table, of in sorted(parts.items())
                    for part, folders in sorted(of.items()) for folder in folders]
            paths = paths | {"parts": self.write(self.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1), "parts", batch)}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(int(batch), t, p, now) for t, p in sorted(paths.items())]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
         .json(f"{self.root}/commits/b{batch}-{uuid.uuid4().hex[:12]}"))

    def write_parts(self, df: DataFrame, table: str, batch: int, by: list[str]) -> Parts:
        """Write rows to a fresh folder for each value of the ``by`` columns."""
        load = f"load=b{batch}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/tables/{table}/{load}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        names = sorted({file.rsplit("/", 1)[0].split(f"/{load}/")[1] for file in files})
        self.made |= {f"{self.root}/tables/{table}/{load}/{name}" for name in names}
        return {name: [f"{load}/{name}"] for name in names}

    def remove_made(self, folders: Iterable[str]) -> list[str]:
        """Delete those of the part folders that this object wrote itself; return the others."""
        files, jvm = self.spark.sparkContext._jsc.hadoopConfiguration(), self.spark._jvm
        for folder in self.made.intersection(folders):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(files).delete(path, True)
        others = sorted(set(folders) - self.made)
        self.made -= set(folders)
        return others

    # reading ---------------------------------------------------------------
    def parts(self, batch: int | None = None) -> dict[str, Parts]:
        """The committed index of all tables kept in parts (without entries before the first load)."""
        path, parts = self.manifest(batch).get("parts"), {table: {} for table in STORED}
        for row in self.spark.read.schema(PARTS_SCHEMA).parquet(path).collect() if path else []:
            parts[row["table"]].setdefault(row["part"], []).append(row["folder"])
        return parts

    def all_folders(self, table: str) -> list[str]:
        """Part folders of a table in any committed state."""
        indexes = [r["path"] for r in self.commits().filter(F.col("table") == "parts").select("path").distinct().collect()]
        rows = self.spark.read.schema(PARTS_SCHEMA).parquet(*indexes).filter(F.col("table") == table)
        return [f"{self.root}/tables/{table}/{r['folder']}" for r in rows.select("folder").distinct().collect()]

    def folders(self, table: str, parts: Parts) -> list[str]:
        return [f"{self.root}/tables/{table}/{folder}" for folders in parts.values() for folder in folders]

    def read_parts(self, table: str, parts: Parts, only: Iterable[str] | None = None, details: bool = False) -> DataFrame:
        """Parts of a table in one scan.

        ``details`` adds ``_metadata`` with each row's file, and keeps replaced rows
        and the column that tells when a row replaced another.
        """
        schema, wanted = STORED[table], parts if only is None else {p: parts[p] for p in only if p in parts}
        stored = T.StructType([*schema.fields, *([REPLACED_AT] if table in REPLACEABLE else [])])
        if not wanted:
            empty = self.spark.createDataFrame([], stored if details else schema)
            return empty.withColumn("_metadata", F.struct(F.lit("").alias("file_path"), F.lit(0).alias("file_size"))) if details else empty
        scan = lambda parts: (self.spark.read.schema(stored).option("basePath", f"{self.root}/tables/{table}")
                              .parquet(*self.folders(table, parts)))
        rows = scan(wanted)
        if details:
            return rows.select(*stored.names, "_metadata")
        # A part's first folder has nothing to replace.
        later = {part: folders[1:] for part, folders in wanted.items() if len(folders) > 1}
        if table in REPLACEABLE and later:
            rows = newest_rows(rows, scan(later), REPLACEABLE[table])
        return rows.select(*schema.names)

    def commits(self) -> DataFrame:
        """The log of commits, from the last one that erased earlier states on."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")
            start = F.max(F.when(F.col("table") == ERASED, F.col("committed_at"))).over(Window.partitionBy(F.lit(0)))
            return log.withColumn("_start", start).filter("_start IS NULL OR committed_at >= _start").drop("_start")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":   # an unreadable store isn't an empty one
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest_paths(self, table: str) -> list[str]:
        """For every committed batch, the folder that its latest commit names."""
        latest = (self.commits().filter(F.col("table") == table).groupBy("batch_id")
                  .agg(F.max_by("path", "committed_at").alias("path")))
        return [r["path"] for r in latest.orderBy("batch_id").collect()]

    def last_committed(self) -> int | None:
        """The newest committed batch, or None for an empty store."""
        return self.commits().agg(F.max("batch_id")).first()[0]

    def manifest(self, batch: int | None = None) -> dict[str, str]:
        """Table paths of a committed batch (the newest by default).

        A batch committed twice (a rerun) resolves to its latest record.
        """
        commits = self.commits()
        if batch is None:
            batch = self.last_committed()
        if batch is None:
            return {}
        rows = (commits.filter(F.col("batch_id") == batch)
                .groupBy("table").agg(F.max_by("path", "committed_at").alias("path")).collect())
        return {r["table"]: r["path"] for r in rows}

    def read(self, table: str, batch: int | None = None,
             columns: list[str] | None = None) -> DataFrame | None:
        """A committed table; ``columns`` restores the column order that
        partitioned folders lose (partition columns come last)."""
        paths = self.manifest(batch)
        if table in paths:
            df = self.spark.read.parquet(paths[table])
        elif table in STORED and "parts" in paths:
            df = self.read_parts(table, self.parts(batch)[table])
        else:
            return None
        return df.select(*columns) if columns else df


def newest_rows(rows: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Leave out rows that one of the ``later`` rows replaced. Few keys are ever replaced, so the joined side is small."""
    at = REPLACED_AT.name
    last = later.filter(F.col(at).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(at).alias("_last"))
    return rows.join(last, F.col(key) == F.col("_key"), "left").filter(F.col("_last").isNull() | (F.col(at) == F.col("_last")))


def writers(spark: SparkSession) -> int:
    """Tasks that write day folders: the cluster's shuffle setting, at least one per core. A fixed
    number, since adaptive execution would fold many small day folders into one task."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def by_day(df: DataFrame, day: str, cluster_by: str | None = None) -> DataFrame:
    """Deal rows out for a write partitioned by day, sorted within each file.

    Range partitioning on (day, cluster column) sends each day's rows to tasks in
    order, so a busy day is split across several tasks and files instead of
    landing on one.
    """
    keys = [day, *([cluster_by] if cluster_by else [])]
    return df.repartitionByRange(writers(df.sparkSession), *keys).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                cluster_by: str | None = None) -> None:
    """Write Parquet, optionally partitioned by a day column and clustered."""
    if partition_by:
        by_day(df, partition_by, cluster_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
