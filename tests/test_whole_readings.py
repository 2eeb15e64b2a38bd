"""Test selecting each hour's earliest reading as a whole row rather than per measure."""

from hazeline.operators.readings import earliest_readings
from hazeline.schemas import WEATHER
from tests.building import make_readings
from tests.comparing import assert_same_rows
from tests.measuring import shuffled_bytes


def test_whole_row_deduplication_returns_same_rows_with_smaller_shuffle(spark):
    edge_cases = [
        (2, 0, 1, None),
        (2, 0, 2, 5.0),
        (2, 1, 1, float("inf")),
        *[(2, 2, 3, 1.0)] * 2,
    ]
    readings = make_readings(
        spark, WEATHER, *edge_cases, *((1, n, n + 1, n % 7 / 2) for n in range(4000))
    )
    readings = readings.withColumns(
        {m: readings[m] + n for n, m in enumerate(WEATHER.measures)}
    )
    with shuffled_bytes(spark) as per_measure_bytes:
        expected = earliest_readings(readings, WEATHER).toArrow()
    with shuffled_bytes(spark) as whole_row_bytes:
        actual = earliest_readings(readings, WEATHER, whole=True).toArrow()
    assert_same_rows(actual, expected)
    assert sum(whole_row_bytes) < 0.75 * sum(per_measure_bytes)
