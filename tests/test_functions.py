"""Tests for column expressions: wall-clock arithmetic, exact sums, keys and fingerprints."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tripmart.functions import clock, identity, measures, names
from tripmart.session import create_local_df, overridden


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Pacific/Apia", "Asia/Kathmandu"]
)
def test_wall_clock_ignores_session_time_zone(spark, zone):
    before_dst_gap = clock.timestamp_ntz_literal("2024-03-10 01:30")
    in_dst_gap = clock.timestamp_ntz_literal("2024-03-10 02:30:00.5")
    skipped_day = clock.timestamp_ntz_literal("2011-12-30 23:59:59")
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark,
            clock.seconds_between(before_dst_gap, in_dst_gap),
            clock.date_key(skipped_day),
            clock.weekday_name(skipped_day),
            clock.month_start(skipped_day),
            clock.to_epoch_micros(
                clock.timestamp_ntz_literal("1969-12-31 23:59:59.999999")
            ),
        )
    assert actual == (3600.5, 20111230, "Friday", date(2011, 12, 1), -1)


@pytest.mark.parametrize(
    "day", [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31), None]
)
def test_date_key_round_trips(spark, day):
    df = create_local_df(spark, [(day,)], "day date")
    assert rows(df.select(clock.date_from_key(clock.date_key("day")))) == [(day,)]


def test_exact_sum_does_not_depend_on_partitioning(spark):
    df = create_local_df(
        spark, [(0.1,)] * 30 + [(1e12,), (-1e12,), (None,)], "amount double"
    )
    for num_partitions in (1, 7):
        assert rows(
            df.repartition(num_partitions).agg(measures.exact_sum("amount"))
        ) == [(3.0,)]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e15, 1.01, 2.02, -1e15], 3.03),
        ([1e19, -0.07, -1e19], -0.07),
        ([1e14 + 0.25, *[0.01] * 50], 1e14 + 0.75),
        ([1e300, 1.01], 1e300),
    ],
)
def test_exact_sum_preserves_precision_with_extreme_values(spark, amounts, total):
    df = create_local_df(spark, [(amount,) for amount in amounts], "amount double")
    for num_partitions in (1, 7):
        assert rows(
            df.repartition(num_partitions).agg(measures.exact_sum("amount"))
        ) == [(total,)]


@pytest.mark.parametrize(
    ("sums", "count", "mean"),
    [
        (2.01, 2, 1.01),
        (-2.01, 2, -1.01),
        (0.04, 3, 0.01),
        (None, 0, None),
    ],
)
def test_mean_rounds_half_away_from_zero(spark, sums, count, mean):
    df = create_local_df(spark, [(sums, count)], "sums double, counts bigint")
    assert rows(df.agg(measures.rounded_mean("sums", "counts"))) == [(mean,)]


def test_floor_divide_matches_python(spark):
    numbers = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    df = create_local_df(spark, [(number,) for number in numbers], "n bigint")
    assert rows(df.select(measures.floor_divide("n", 60))) == [
        (n // 60,) for n in numbers
    ]


def test_content_hashes_match_iff_values_are_equal(spark):
    distinct_rows = [
        (0.0, None),
        (None, 0.0),
        (None, None),
        (1.0, 2.0),
        (2.0, 1.0),
        (-0.05, 1.0),
        (0.05, 1.0),
    ]
    df = create_local_df(spark, [*distinct_rows, (-0.0, None)], "a double, b double")
    hashes = [
        row_hash
        for (row_hash,) in df.select(identity.content_hash(["a", "b"])).collect()
    ]
    assert len(set(hashes)) == len(distinct_rows)
    assert hashes[-1] == hashes[0]


def test_fingerprint_is_sensitive_to_duplicates_and_nulls_but_not_row_order(spark):
    base_rows = [(1.0, None), (0.0, 2.0)]
    multisets = {
        "base": base_rows,
        "reordered": [(-0.0, 2.0), (1.0, None)],
        "two more copies": [*base_rows, base_rows[0], base_rows[0]],
        "null turned zero": [(1.0, 0.0), (0.0, 2.0)],
        "value moved": [(None, 1.0), (0.0, 2.0)],
        "values swapped between rows": [(0.0, None), (1.0, 2.0)],
    }
    records = [(name, *row) for name, multiset in multisets.items() for row in multiset]
    df = create_local_df(spark, records, "bag string, a double, b double")
    fingerprints = dict(
        rows(df.groupBy("bag").agg(identity.multiset_fingerprint(["a", "b"])))
    )
    assert fingerprints["base"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(multisets) - 1


def test_extract_file_month_and_ascii_lower(spark):
    actual = evaluate(
        spark,
        names.extract_file_month(F.lit("trips_2024-13_2023-11_2022-01")),
        names.extract_file_month(F.lit("trips_latest")),
        names.ascii_lower(F.lit(" PULocationÉ")),
    )
    assert actual == ("2023-11", None, " pulocationÉ")
