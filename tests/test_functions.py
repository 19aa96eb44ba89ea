import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from gatehouse import functions as fn
from gatehouse.sources.local import create_local_dataframe
from tests.support import at


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each input value of column ``v``."""

    def evaluate(expression, dtype, *inputs):
        df = create_local_dataframe(spark, [(value,) for value in inputs], f"v {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_bucket_is_never_negative(apply):
    assert apply(fn.bucket("v", 5), "smallint", -7, 0, 7, None) == [3, 0, 2, None]
    with pytest.raises(ValueError):
        fn.bucket("v", 0)


def test_is_finite(apply):
    numbers = (1.0, math.inf, -math.inf, math.nan, None)
    assert apply(fn.is_finite("v"), "double", *numbers) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_concat_text_casts_numbers_and_propagates_nulls(apply):
    label = fn.concat_text("item_", col("v"), 0)
    assert apply(label, "bigint", 10**12, None) == ["item_10000000000000", None]


def test_contains_any_matches_literals_and_ignores_only_ascii_case(apply):
    has_marker = fn.contains_any("v", ["unknown queue", "a.b"])
    texts = ("UNKNOWN Queue", "un\N{KELVIN SIGN}nown queue", "axb", None)
    assert apply(has_marker, "string", *texts) == [True, False, False, None]
    assert apply(fn.contains_any("v", []), "string", "any") == [False]


def test_starts_with_any_treats_string_as_single_prefix(apply):
    assert apply(fn.starts_with_any("v", "Error"), "string", "Errors", "E") == [
        True,
        False,
    ]


def test_matches_rejects_trailing_newline(apply):
    assert apply(fn.matches("v", "a|b"), "string", "b", "a\n", "ab") == [
        True,
        False,
        False,
    ]


def test_durations_are_exact_and_round_down(apply):
    start = lit("2024-01-01").cast("timestamp_ntz")
    end_times = (at(0.0019), at(-0.0001), at(0.001, days=2_000_000))
    assert apply(fn.millis_between(start, "v"), "timestamp_ntz", *end_times) == [
        1,
        -1,
        2_000_000 * 86_400_000 + 1,
    ]


def test_time_functions_ignore_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    midnight = lit("2024-03-10").cast("timestamp_ntz")
    assert apply(fn.hour_start("v"), "timestamp_ntz", dst_gap_time) == [
        datetime(2024, 3, 10, 2)
    ]
    assert apply(fn.month_start("v"), "timestamp_ntz", dst_gap_time) == [
        date(2024, 3, 1)
    ]
    noon = datetime(2024, 3, 10, 12)
    assert apply(fn.seconds_between(midnight, "v"), "timestamp_ntz", noon) == [
        12 * 3600
    ]
