"""JSON documents: parsing body columns and reading JSON files.

Bodies are parsed with declared schemas in PERMISSIVE mode. A body that is
not valid JSON is never guessed at: its fields are NULL and the caller can
route it to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.sources.schemas import CORRUPT

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_json(body, schema: T.StructType) -> Column:
    """Parse a JSON text column with `schema` (which holds the corrupt-record field)."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, schema, _PARSE_OPTIONS)


def with_parsed(df: DataFrame, body: str, schema: T.StructType, name: str = "doc") -> DataFrame:
    """Add column `name`: `body` parsed with `schema`, evaluated exactly once per row.

    Filters on parsed fields would otherwise be pushed below the projection
    and re-parse the text once per reference. Producing the struct through a
    one-element `inline` makes it a generator output that later filters and
    projections read as a plain column.
    """
    parsed = F.struct(parse_json(body, schema).alias(name))
    return df.select("*", F.inline(F.array(parsed)))


def is_json_object(body, parsed) -> Column:
    """True when `body` is a valid JSON object.

    A parse that fills no corrupt-record field proves it. Only bodies flagged
    as corrupt (bad syntax, or a field of another type) are checked again
    with `json_object_keys`, which is NULL for anything but a valid object.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.when(body.isNull(), F.lit(False)).otherwise(
        (parsed.isNotNull() & parsed[CORRUPT].isNull()) | F.json_object_keys(body).isNotNull()
    )


def read_json_records(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Line-delimited JSON from files, globs or folders (one record per line)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_json_documents(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents; a top-level array yields one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(paths)


def read_feature_collections(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """One row per feature of feature-collection files, keeping `properties` nested."""
    docs = read_json_documents(spark, paths, schema)
    return docs.select(F.inline("features"))


def read_archive_responses(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Archive responses landed as `{root}/{city}/...json`, one document per line.

    Folders are read recursively; the city exists only in the path, so it is
    taken from the file's own path and percent-decoded.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", True).json(root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.withColumn("city", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))


def read_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Archive responses landed under `{root}/city=../start_date=../end_date=..` folders.

    Returns the parsing shape of `agrolens.operators.weather.parse_landings`:
    city, start_date, end_date, doc and is_object. Partition values come from
    the folder names; the declared schema keeps them as text and dates.
    """
    from agrolens.sources.schemas import ARCHIVE_BODY

    schema = T.StructType(list(ARCHIVE_BODY.fields) + [
        T.StructField("city", T.StringType()), T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType())])
    df = spark.read.schema(schema).option("columnNameOfCorruptRecord", CORRUPT).json(root)
    body_fields = [f.name for f in ARCHIVE_BODY.fields]
    doc = F.struct(*[F.col(n) for n in body_fields])
    ok = F.col(CORRUPT).isNull() | F.json_object_keys(F.col(CORRUPT)).isNotNull()
    return df.select("city", "start_date", "end_date", doc.alias("doc"), ok.alias("is_object"))
