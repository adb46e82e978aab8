import random

import pytest

from tripmart.operators import impute


@pytest.mark.parametrize(
    "values,expected",
    [([1, 2, 3, 4, None], 3), ([1, 2, 3, 4, 5, None], 3), ([1, 1, 2, 2, None], 2), ([7, None], 7)],
)
def test_upper_median_small_cases(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    assert impute.upper_median(df, "x") == expected


def test_all_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    with pytest.raises(ValueError):
        impute.upper_median(df, "x")


def test_bracketing_agrees_with_sorting(spark):
    rng = random.Random(7)
    for n in (1, 2, 101, 2000):
        values = [round(rng.uniform(-50, 50), 2) for _ in range(n)] + [rng.choice([1.0, 2.0]) for _ in range(n // 3)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
        assert impute.upper_median(df, "x", accuracy=100) == sorted(values)[len(values) // 2]


def test_medians_of_many_columns_together_agree_with_sorting(spark):
    rng = random.Random(3)
    rows = [
        (rng.gauss(0, 1e6), rng.randrange(2**62, 2**62 + 3000), rng.choice([1, 1, 1, 9]), rng.choice([None, -0.5, 2.5]), i % 2, 7)
        for i in range(3000)]
    df = spark.createDataFrame(rows, "wide double, large long, common int, `with gaps` double, halves int, same int")
    expected = {}
    for name, values in zip(df.columns, zip(*rows)):
        values = sorted(v for v in values if v is not None)
        expected[name] = values[len(values) // 2]
    # A coarse sketch makes the search take several rounds.
    assert impute.upper_medians(df, df.columns, accuracy=20) == expected
    assert impute.upper_medians(df, df.columns) == expected


def test_columns_share_their_passes(spark, monkeypatch):
    passes = []
    aggregate = type(spark.range(1)).agg
    monkeypatch.setattr(type(spark.range(1)), "agg", lambda self, *columns: passes.append(len(columns)) or aggregate(self, *columns))
    df = spark.range(999).selectExpr(*[f"id * {k} as c{k}" for k in range(1, 7)])
    assert impute.upper_medians(df, df.columns) == {f"c{k}": 499 * k for k in range(1, 7)}
    assert passes == [6, 6, 6]


def test_fill_keeps_present_values(spark):
    df = spark.createDataFrame([(1.0, 1), (None, None), (float("nan"), 3), (4.0, 4)], "a double, b int")
    out = impute.impute_median(df, ["a", "b"]).collect()
    assert [tuple(r) for r in out] == [(1.0, 1), (4.0, 3), (4.0, 3), (4.0, 4)]


def test_csv_round_trip_with_quotes(spark, tmp_path):
    from tripmart.plans.imputation import impute_csv
    from tripmart.sources.files import write_csv

    # Made-up passenger rows for the test, with commas and quotes inside names.
    rows = [
        (1, 0, 3, 'Doe, Mr. "Jack"', 22.0, 1, 0, 7.25),
        (2, 1, 1, "Roe, Mrs. Ann (Smith)", None, 1, 0, None),
        (3, 1, 3, "Poe, Miss. Él", 26.0, 0, 0, 7.92),
        (4, 1, 1, "Moe, Mrs. Jo", 35.0, 1, 0, 53.1),
    ]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Name string, Age double, SibSp int, Parch int, Fare double")
    write_csv(df, str(tmp_path / "in"))
    out = impute_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([(22.0, 7.25, 0, 3, 1, 0), (26.0, 7.92, 0, 1, 1, 1), (26.0, 7.92, 0, 3, 0, 1), (35.0, 53.1, 0, 1, 1, 1)])
