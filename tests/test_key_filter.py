"""Tests for the pre-join filter that excludes rows whose join keys cannot match."""

from airshed.operators.key_filter import split_by_keys
from tests.support import collect_values


def test_split_by_keys_emits_each_row_once_with_no_false_negatives(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "if(id = 0, null, timestamp_ntz '2024-03-09 02:00' + make_dt_interval(id % 3)) AS time",
        "if(id % 7 = 0, null, 'Mill') AS station",
    )
    keys_df = df.filter("id % 10 = 0").selectExpr("int(id) AS id", "time", "station")
    candidate_ids, unmatched_ids = (
        collect_values(split_df, "id")
        for split_df in split_by_keys(df, keys_df, df.columns, "time")
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        set(candidate_ids) >= set(range(10, 20_000, 10))
        and len(candidate_ids) < 2_050
        and 0 in unmatched_ids
    )
