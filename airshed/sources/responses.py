"""Strict JSON parsing of landed HTTP responses, shared by both feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    when,
)

from airshed.functions.columns import first_matching_label
from airshed.scratch import unique_name

HTTP_OK = 200

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def filter_successful_responses(responses: DataFrame, copies: bool) -> DataFrame:
    """Return the responses with HTTP status 200. The filter is pushed down to the scan.

    Deduplication requires a shuffle. Jobs that handle duplicates downstream can set `copies` to skip it.
    """
    successful = responses.filter(col("http_status") == HTTP_OK).drop("request_url")
    return successful if copies else successful.distinct()


def ensure_min_partitions(responses: DataFrame) -> DataFrame:
    """Repartition the responses only if there are too few partitions to parse them on every core.

    Bodies compress so well that a single input split can take minutes to parse.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses
        if responses.rdd.getNumPartitions() >= cores
        else responses.repartition(cores, "payload_id")
    )


def parse_responses(responses: DataFrame, body_schema: str) -> DataFrame:
    """Replace the JSON string column `payload` with the parsed `body` and a `fault` error code.

    `fault` is "http_error" if the status is not 200, "malformed" if the payload is not exactly one complete
    JSON object, and null otherwise. `body` is null whenever `fault` is set. A field whose type does not
    match `body_schema` becomes null without affecting other fields. Duplicate keys are allowed.
    """
    is_successful = col("http_status").eqNullSafe(HTTP_OK)
    # from_json ignores anything after the first value. To detect trailing content, put the payload in
    # an array followed by a sentinel, which is the second element only if the payload is exactly one value.
    # The array and sentinel use a random key, so a payload cannot redefine the array or forge the sentinel.
    sentinel_key = unique_name("seal")
    json_array = concat(
        lit("["),
        when(is_successful, col("payload")),
        lit(f',{{"{sentinel_key}":true}}]'),
    )
    envelope = concat(lit(f'{{"{sentinel_key}":'), json_array, lit("}"))
    schema = f"{sentinel_key} array<struct<{body_schema}, {sentinel_key} boolean>>, suspect string"
    # The generator blocks predicate pushdown, so each payload is parsed once rather than once per reference.
    parsed = responses.select(
        "*", inline_outer(array(from_json(envelope, schema, _STRICT_JSON)))
    )

    # from_json flags both syntax errors and type mismatches as corrupt records. Re-parse only the flagged
    # payloads as strings, which rules out type mismatches.
    is_well_formed = (
        col("suspect").isNull()
        | from_json(json_array, "array<string>", _STRICT_JSON).isNotNull()
    )
    is_complete = (
        (array_size(sentinel_key) == 2)
        & get(sentinel_key, 1)[sentinel_key]
        & is_well_formed
    )
    error_code = first_matching_label(
        [(~is_successful, "http_error"), (col("body").isNull(), "malformed")]
    )
    return (
        parsed.withColumn("body", when(is_complete, get(sentinel_key, 0)))
        .withColumn("fault", error_code)
        .drop("payload", sentinel_key, "suspect")
    )
