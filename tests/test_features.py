"""Tests for rescaling, labelling, one-hot encoding and standardisation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.book.loan_book import delinquency_label, scaled_delay
from loanrisk.functions.numbers import Range, rounded_ratio
from loanrisk.operators.features import (
    Featurizer,
    OneHotEncoder,
    Scaler,
    fill_missing_values,
)
from loanrisk.operators.moments import (
    unpivot_moments,
    column_ranges,
    moments_agg,
    pool_moments,
)
from loanrisk.plans.preparation import clean_tables, one_hot_rows
from loanrisk.schema import JOINED_EXPORTS
from loanrisk.sources.stored import read_stored
from tests.helpers import collect_sorted_tuples


def make_single_column_df(spark, values, dtype="double"):
    return spark.createDataFrame([(value,) for value in values], f"x {dtype}").coalesce(
        1
    )


@pytest.mark.parametrize("high, boundary", [(791.0, 678.0), (1379.0, 1182.0)])
def test_scaled_delay_of_exactly_180_is_not_severe(spark, high, boundary):
    scaled_col = scaled_delay(Range(0.0, high), "x")
    delays_df = make_single_column_df(
        spark, [boundary, boundary + 1, None, math.nan, math.inf]
    )
    rows = delays_df.select(scaled_col, delinquency_label(scaled_col)).collect()
    assert rows[0][0] == 180.0
    assert [label for _, label in rows] == [0, 1, 0, 0, 0]


@pytest.mark.parametrize("delay_range", [Range(5.0, 5.0), Range(None, None)])
def test_degenerate_range_rescales_to_null(spark, delay_range):
    assert collect_sorted_tuples(
        make_single_column_df(spark, [5.0]).select(scaled_delay(delay_range, "x"))
    ) == [(None,)]


def test_imputation_preserves_keys_and_empty_strings(spark):
    rows = [(None, math.nan, None), (1, None, "")]
    df = spark.createDataFrame(rows, "k long, x double, g string")
    assert collect_sorted_tuples(fill_missing_values(df, ["x"], {"g": "M"})) == [
        (1, 0.0, ""),
        (None, 0.0, "M"),
    ]


def test_first_level_and_unseen_values_encode_as_all_zeros(spark):
    encoder = OneHotEncoder.fit(
        make_single_column_df(spark, ["b", "c.d", "a", "b"], "string"), ["x"]
    )
    encoded_df = encoder.transform(
        make_single_column_df(spark, ["a", "b", "c.d", "B", None], "string")
    )
    assert encoded_df.columns == ["x_b", "x_c.d"]
    assert encoded_df.collect() == [(0, 0), (1, 0), (0, 1), (0, 0), (0, 0)]


def test_single_level_produces_no_indicator(spark):
    df = make_single_column_df(spark, ["a"], "string")
    encoder = OneHotEncoder.fit(df, ["x"])
    assert collect_sorted_tuples(encoder.transform(df).select(encoder.digits("x"))) == [
        ("",)
    ]


def test_levels_differing_only_in_case_get_distinct_columns():
    encoder = OneHotEncoder({"g": ["F", "M", "m", "m__2"]})
    assert [indicator.name for indicator in encoder.indicators] == [
        "g_M",
        "g_m",
        "g_m__2",
    ]
    assert [indicator.column for indicator in encoder.indicators] == [
        "g_M",
        "g_m__3",
        "g_m__2",
    ]


def test_vectors_with_a_thousand_levels_avoid_codegen_fallback(spark, session_settings):
    session_settings("spark.sql.codegen.fallback", "false")
    session_settings("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    encoder = OneHotEncoder({"g": [f"{n:04d}" for n in range(1_000)], "h": ["only"]})
    df = spark.range(1_002).selectExpr(
        "double(id) AS x", "if(id < 1001, lpad(id, 4, '0'), null) AS g", "'only' AS h"
    )
    vectors = [
        vector
        for (vector,) in df.select(Featurizer(("x",), encoder).vector()).collect()
    ]
    assert np.array_equal(vectors, np.c_[np.arange(1_002), np.eye(1_002, 999, -1)])


def test_column_ranges_ignore_non_finite_values(spark):
    df = make_single_column_df(spark, [math.nan, math.inf, -math.inf, None, 2.0, 1.0])
    assert column_ranges(df, "x") == [Range(1.0, 2.0)]


def test_exceeding_max_levels_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("loanrisk.operators.features.MAX_LEVELS", 2)
    with pytest.raises(ValueError, match="more than 2 levels"):
        OneHotEncoder.fit(make_single_column_df(spark, "abc", "string"), ["x"])


@pytest.mark.parametrize(
    "fitted, applied, expected",
    [
        ([1.0, 2.0, 3.0], [1.0, 2.0, 4.0], [-1.224745, 0.0, 2.449490]),
        ([0.1, 0.1, 0.1], [0.1, 2.1], [0.0, 2.0]),
        ([], [1.0], [None]),
    ],
    ids=["population deviation", "constant", "no rows"],
)
def test_scaler_standardises_with_fitted_statistics(spark, fitted, applied, expected):
    scaled_df = Scaler.fit(make_single_column_df(spark, fitted), ["x"]).transform(
        make_single_column_df(spark, applied)
    )
    assert [row.x for row in scaled_df.collect()] == pytest.approx(expected)


def test_pooled_moments_match_global_moments_with_large_offset(spark):
    df = spark.range(5_000).selectExpr(
        "floor(sqrt(id)) % 50 AS part", "1e8 + sin(id) AS x"
    )
    group_moments_df = df.groupBy("part").agg(
        F.count("*").alias("row_count"), moments_agg("x").alias("x")
    )
    pooled = pool_moments(unpivot_moments(group_moments_df, ["x"])).first()
    values = np.array([row.x for row in df.collect()])
    assert pooled.row_count == 5_000
    assert (pooled.min_value, pooled.max_value) == (min(values), max(values))
    assert pooled.mean_value == pytest.approx(values.mean(), rel=1e-14)
    assert pooled.variance == pytest.approx(values.var(), rel=1e-7)


def test_featurizer_save_load_round_trip(spark, tmp_path):
    encoder = OneHotEncoder({"g": ["", 'sé"paré', "😀"], "a": ["x", "y"]})
    featurizer = Featurizer(("x",), encoder, Scaler({"x": 0.1 + 0.2}, {"x": 1 / 3}))
    featurizer.save(spark, str(tmp_path))
    loaded = Featurizer.load(spark, str(tmp_path))
    assert (loaded, loaded.names) == (featurizer, featurizer.names)


def test_rounded_ratio_rounds_half_up(spark):
    counts_df = spark.createDataFrame(
        [(3, 20_000), (10_001, 20_000), (0, 0)], "a long, b long"
    )
    assert collect_sorted_tuples(counts_df.select(rounded_ratio("a", "b"))) == [
        (0.0002,),
        (0.5001,),
        (None,),
    ]


def test_each_cleaned_table_is_stored_with_only_its_own_columns(
    spark, awkward_dir, tmp_path
):
    clean_tables(spark, awkward_dir, str(tmp_path))
    for export in JOINED_EXPORTS:
        stored_df = read_stored(spark, str(tmp_path), f"clean_{export.name}")
        assert stored_df.columns == ["row_ord", "account_key", *export.values]


def test_encoded_table_is_stored_with_one_column_per_non_reference_level(
    spark, small_dir, tmp_path
):
    one_hot_rows(spark, small_dir, str(tmp_path))
    columns = set(read_stored(spark, str(tmp_path), "encoded_table").columns)
    assert {"gender_M", "gender_M ", "gender_m__2", "marital_status_n.d."} <= columns
    assert not {"gender", "gender_F", "marital_status"} & columns
