"""CSV readers and writers for export files.

Quoted fields may hold commas, doubled quotes and line breaks; values are
never trimmed. Multi-line parsing makes Spark read each file in one task,
so it is only switched on for files that need it (product metadata), and
the rows are spread over the cluster right after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import MISSING_TOKENS

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "encoding": "UTF-8"}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = False) -> DataFrame:
    """Bind a declared schema by position, skip the header, fail on bad lines."""
    reader = spark.read.options(**_COMMON).option("mode", "FAILFAST").option(
        "enforceSchema", "true").option("multiLine", str(multiline).lower())
    df = reader.schema(schema).csv(path)
    if not multiline:
        return df
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def read_csv_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """As ``read_csv_typed`` for files whose quoted fields span lines."""
    return read_csv_typed(spark, path, schema, multiline=True)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str],
                     typed: dict[str, T.DataType] | None = None,
                     na_values: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Every column as text (except ``typed`` ones); ``na_values`` become NULL."""
    typed = typed or {}
    schema = T.StructType([T.StructField(c, typed.get(c, T.StringType()), True) for c in columns])
    df = read_csv_typed(spark, path, schema, multiline)
    if na_values:
        df = df.select(*[F.when(~F.col(c).isin(*na_values), F.col(c)).alias(c)
                         if c not in typed else F.col(c) for c in columns])
    return df


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Header row plus types inferred from the values (an extra pass over the data)."""
    return (spark.read.options(**_COMMON).option("inferSchema", "true")
            .option("multiLine", str(multiline).lower()).csv(path))


def sort_lines(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into typed rows and unreadable lines; a bad line never touches its neighbours.

    ``folder`` holds export files with a header in which each record is one line. An export
    may also be a folder of part files under its name. Returns the readable rows, and
    (row_index, review_file, reason, line) of each distinct other line. The reason is
    'open_quote', 'too_few_fields', 'too_many_fields' or, for a value that its column can't
    take, 'bad_type'. review_file is the export's path below ``folder``. row_index is the number before the first comma, if there is one.
    """
    header, corrupt = ",".join(schema.names), "_corrupt_record"
    inside = F.substring_index(F.col("_metadata.file_path"), f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    file = F.url_decode(F.replace(F.regexp_replace(inside, "/part-[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.col("value").alias("line"), file.alias("review_file"))
             .filter(F.col("line") != header))
    # Quoted text goes piece by piece, doubled quotes included; a quote that stays was never closed.
    bare = F.regexp_replace("line", '"[^"]*"', "")
    fields = F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1
    row = F.from_csv("line", f"{schema.toDDL()}, {corrupt} STRING",
                     {k: v for k, v in _COMMON.items() if k not in ("header", "encoding")}
                     | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "maxCharsPerColumn": "-1"})
    read = lines.withColumn("row", row).withColumn(
        "reason", F.when(bare.contains('"'), "open_quote").when(fields < len(schema), "too_few_fields")
        .when(fields > len(schema), "too_many_fields").when(F.col(f"row.{corrupt}").isNotNull(), "bad_type"))
    bad = read.filter("reason IS NOT NULL").select(
        F.substring_index("line", ",", 1).try_cast("bigint").alias("row_index"), "review_file", "reason", "line").distinct()
    return read.filter("reason IS NULL").select(*[F.col(f"row.{name}").alias(name) for name in schema.names]), bad


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header, no index, quotes only where needed, NULL as an empty field."""
    (df.write.mode(mode).options(**_COMMON).option("nullValue", "").option("emptyValue", '""')
     .option("quoteAll", "false").option("lineSep", "\n").csv(path))
