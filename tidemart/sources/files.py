"""Loading header CSV files and exporting results as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.sources.schemas import ALL_SCHEMAS

# Text forms of dates and times in the CSV files.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true", "mode": "FAILFAST", "quote": '"', "escape": '"',
    "nullValue": "", "dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT, "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def list_folder(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Name of everything in a folder, and whether it is a folder itself; nothing for a missing one.

    Uses the Hadoop file system of the session, so the folder can be on any storage the
    cluster reads.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    return {status.getPath().getName(): status.isDirectory() for status in fs.listStatus(path)}


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table name (file name without extension) to path for every .csv file of a folder."""
    names = sorted(name for name, is_folder in list_folder(spark, folder).items()
                   if not is_folder and name.lower().endswith(".csv"))
    return {name[:-4]: f"{folder.rstrip('/')}/{name}" for name in names}


def has_broken_values(spark: SparkSession, path: str) -> bool:
    """Whether quoted values of a CSV file hold line breaks: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A header CSV file with a declared schema, failing on a malformed row; inferred without one.

    Large files are split over many tasks.  Only a file with line breaks inside its values is read in one task.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=has_broken_values(spark, path))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, folder: str) -> None:
    """Writes rows as header CSV in the format ``read_csv`` reads."""
    df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "enforceSchema")}) \
        .option("emptyValue", '""').csv(folder)


def ingest_csv_folder(spark: SparkSession, folder: str, db: str, storage_root: str) -> DataFrame:
    """Loads every CSV file of a folder as a table of the namespace; rows per table loaded.

    Known tables are read with their declared schema, other files with inferred types.
    A malformed file raises instead of losing rows; a missing or empty folder loads nothing.
    """
    from tidemart.plans.warehouse import store_table
    from tidemart.sources.tables import ensure_namespace

    files = list_csv_files(spark, folder)
    loaded = []
    if files:
        ensure_namespace(spark, db, f"{storage_root.rstrip('/')}/{db}.db")
    for name, path in files.items():
        full = store_table(read_csv(spark, path, ALL_SCHEMAS.get(name)), db, name, storage_root)
        loaded.append((name, spark.table(full).count()))
    return spark.createDataFrame(loaded, "table_name string, row_count bigint")


def inferred_profile(spark: SparkSession, path: str) -> DataFrame:
    """Position, name, inferred type and NULL count of every column of an unknown CSV file."""
    df = read_csv(spark, path)
    fields = df.schema.fields
    plain = df.toDF(*(f"c{i}" for i in range(len(fields))))  # names of unknown files may hold any sign
    return plain.agg(*(F.count_if(F.col(name).isNull()).alias(name) for name in plain.columns)).select(F.inline(F.array(*(
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("inferred_type"), F.col(f"c{i}").alias("null_count"))
        for i, field in enumerate(fields)))))


def export_json_lines(df: DataFrame, folder: str) -> None:
    """Writes rows as JSON lines: NULL fields kept as null, dates and times as ISO text."""
    (df.write.option("ignoreNullFields", "false").option("dateFormat", DATE_FORMAT)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .mode("errorifexists").json(folder))


def read_json_lines(spark: SparkSession, folder: str, key: str, key_type: str = "bigint") -> DataFrame:
    """The written lines of a JSON-lines folder with one field parsed out as a key."""
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    return lines.select(F.get_json_object("line", f"$.{key}").cast(key_type).alias(key), "line")
