"""Read and write response bodies as plain files, with one subfolder per feed.

Single responses are stored as `<feed>/<city>/<name>.json`. A name like `20240315T080000_42` encodes the fetch
time and, optionally, the payload ID. These default to the file's modification time in UTC and a hash of its
path. Spark skips empty files and files whose names start with "_" or ".".

Millions of small files are slow to list and open, so bodies can also be packed. `<feed>/packed` then holds
text files of many bodies, each terminated by the record separator U+001E, which valid JSON never contains.
`<feed>/packed_list` is a manifest that maps each body's SHA-256 to the fetches that returned it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    timestamp_add,
    try_validate_utf8,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from airshed.functions.times import parse_timestamp
from airshed.operators.joins import lookup_join
from airshed.runtime import run_concurrently, create_small_df
from airshed.sources.files import StoragePath
from airshed.sources.responses import HTTP_OK, filter_successful_responses

_RECORD_SEPARATOR = "\x1e"
_FETCH_SCHEMA = "payload_id bigint, city string, fetched_at timestamp_ntz"
_DATED_NAME = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(?:_(\d+))?\.json$"


def save_responses(responses: DataFrame, folder: str, feed: str) -> None:
    """Write the raw bodies of successful responses in packed format to the feed's subfolder of `folder`."""
    target = StoragePath(responses.sparkSession, folder) / feed
    successful = filter_successful_responses(responses, copies=True).filter(
        col("payload").isNotNull()
    )
    manifest = successful.select(
        "payload_id", "city", "fetched_at", sha2("payload", 256).alias("sha256")
    )
    run_concurrently(
        responses.sparkSession,
        lambda: successful.select("payload")
        .distinct()
        .write.text(str(target / "packed"), lineSep=_RECORD_SEPARATOR),
        lambda: manifest.distinct().write.parquet(str(target / "packed_list")),
    )


def read_responses(
    spark: SparkSession, folder: str, feed: str, default_city: str | None = None
) -> DataFrame:
    """Read a feed's bodies as landed responses, with the source path in `file`.

    `default_city` applies to files outside a city folder. A packed record missing from the manifest
    is a fragment of a malformed body and gets a null payload.
    """
    source = StoragePath(spark, folder) / feed
    responses = create_small_df(
        spark, [], f"{_FETCH_SCHEMA}, payload string, file string"
    )
    if source.exists():
        responses = responses.unionByName(
            _read_single_files(spark, source, default_city)
        )
    if (source / "packed_list").exists():
        responses = responses.unionByName(_read_packed_files(spark, source))
    return responses.withColumn("http_status", lit(HTTP_OK))


def _read_single_files(
    spark: SparkSession, source: StoragePath, default_city: str | None
) -> DataFrame:
    files = spark.read.load(
        str(source), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # Paths are URIs, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    rel_path = substr(path, lit(len(str(source)) + 2))
    name = substring_index(rel_path, "/", -1)
    filename_ts = parse_timestamp(
        regexp_replace(name, _DATED_NAME, "$1-$2-$3 $4:$5:$6"), r"[\d-]{10} [\d:]{8}"
    )
    mtime = timestamp_add(
        "microsecond",
        unix_micros("modificationTime"),
        expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    return files.select(
        coalesce(
            regexp_extract(name, _DATED_NAME, 7).try_cast("bigint"), xxhash64(rel_path)
        ).alias("payload_id"),
        when(rel_path != name, substring_index(rel_path, "/", 1))
        .otherwise(lit(default_city))
        .alias("city"),
        coalesce(filename_ts, mtime).alias("fetched_at"),
        try_validate_utf8(col("content").cast("string")).alias("payload"),
        path.alias("file"),
    )


def _read_packed_files(spark: SparkSession, source: StoragePath) -> DataFrame:
    bodies = spark.read.text(str(source / "packed"), lineSep=_RECORD_SEPARATOR)
    bodies = bodies.select(
        "value",
        sha2("value", 256).alias("sha256"),
        col("_metadata.file_path").alias("file"),
    )
    manifest = spark.read.schema(f"{_FETCH_SCHEMA}, sha256 string").parquet(
        str(source / "packed_list")
    )
    payload = when(col("payload_id").isNotNull(), col("value")).alias("payload")
    return lookup_join(bodies, manifest, ["sha256"]).select(
        "payload_id", "city", "fetched_at", payload, "file"
    )
