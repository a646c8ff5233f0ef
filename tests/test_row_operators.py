"""Test selection, cleaning, conversion and scaling on DataFrames small enough to check by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql.functions import col

from skytypes.frames import collect_bounded, create_local_dataframe, iter_pages
from skytypes.operators.cleaning import drop_incomplete
from skytypes.operators.conversion import Conversion
from skytypes.operators.correlation import pairwise_correlations
from skytypes.operators.lookup import join_lookup
from skytypes.operators.scaling import Scaler
from skytypes.operators.selection import first_row, select_list
from skytypes.operators.vectors import assemble, usable_rows, vector_error
from tests.brute_force import close
from tests.comparing import explain_plan

MPS, MPH = "meters per second", "miles per hour"


def test_select_list_supports_expressions_with_commas(spark):
    df = create_local_dataframe(spark, [(1, None)], "a int, b int")
    selected_df = select_list(df, " a , coalesce(b, a + 1) AS c, 'x,y' AS d")
    assert selected_df.first().asDict() == {"a": 1, "c": 2, "d": "x,y"}
    assert select_list(df, "*", keep=[col("a").alias("z")]).columns == ["a", "b", "z"]


@pytest.mark.parametrize(
    "columns", ["a, dew_point", "a + dew_point AS b", "", "a,,a", "a FROM t"]
)
def test_rejects_invalid_select_list(spark, columns):
    with pytest.raises(ValueError):
        select_list(create_local_dataframe(spark, [], "a int"), columns)


def test_first_row_sorts_nulls_last(spark):
    df = create_local_dataframe(spark, [(None,), (2,), (1,)], "a int")
    assert first_row(df, ["a"]).a == 1
    assert first_row(df.limit(0), ["a"]) is None


def test_drop_incomplete_matches_na_drop_for_any_type(spark):
    complete_row = (math.inf, 1.5, "NaN", [None], {"k": None})
    rows = [
        complete_row,
        (math.nan, *complete_row[1:]),
        (1.0, math.nan, *complete_row[2:]),
    ]
    rows += [
        (*complete_row[:i], None, *complete_row[i + 1 :])
        for i in range(len(complete_row))
    ]
    schema = "`a.b` double, `c d` float, s string, l array<int>, m map<string, int>"
    df = spark.createDataFrame(rows, schema)
    assert (
        drop_incomplete(df).collect()
        == df.toDF(*"abcde").na.drop().collect()
        == [complete_row]
    )


@pytest.mark.parametrize(
    "conversion, expected",
    [
        (
            Conversion(" n , d", "Meters Per Second", MPH.upper()),
            (2 * 2.23694, 2.5 * 2.23694),
        ),
        (Conversion("n,d,", MPH, MPS), (2 * 0.44704, 2.5 * 0.44704)),
        (Conversion(["n", "d"], MPH, MPH), (2.0, 2.5)),
        (Conversion("n,d", MPS, "knots", strict=False), (2.0, 2.5)),
        (Conversion("n,d,n", strict=False), (2 * 2.23694 * 2.23694, 2.5 * 2.23694)),
    ],
)
def test_conversion_multiplies_in_place_and_casts_to_double(
    spark, conversion, expected
):
    rows = [(2, "kept", Decimal("2.50")), (None, None, None)]
    converted_df = conversion.apply(
        create_local_dataframe(spark, rows, "n int, s string, d decimal(10, 2)")
    )
    assert converted_df.dtypes == [("n", "double"), ("s", "string"), ("d", "double")]
    assert converted_df.collect() == [
        (expected[0], "kept", expected[1]),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "arguments", [("a,,b",), ("a,A",), ("a", "knots"), ("a", MPS, f" {MPH}")]
)
def test_strict_conversion_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        Conversion(*arguments)


def test_conversion_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="max_wind_speed"):
        Conversion().apply(create_local_dataframe(spark, [], "avg_wind_speed double"))


def test_assemble_accepts_only_numeric_and_string_columns(spark):
    rows = [(0, " 007.5 ", True), (1, "calm", True)]
    df = create_local_dataframe(spark, rows, "n long, s string, b boolean")
    assert [row.features for row in assemble(df, ["s", "n"]).collect()] == [[7.5, 0.0]]
    with pytest.raises(ValueError, match="neither"):
        assemble(df, ["b"])


def test_vector_validation_errors(spark):
    cases = [
        ([0.0, -1.0], None),
        (None, "no vector"),
        ([], "wrong length"),
        ([1.0, 2.0, 3.0], "wrong length"),
        ([1.0, None], "null element"),
        ([math.nan, 1.0], "NaN element"),
        ([None, None], "null element"),
        ([1.0, -math.inf], "infinite element"),
        ([math.inf, 1.0], "infinite element"),
    ]
    df = create_local_dataframe(spark, cases, "v array<double>, expected string")
    assert [row[0] for row in df.select(vector_error("v", 2)).collect()] == [
        c[1] for c in cases
    ]


def test_scaler_matches_mllib_standard_scaler(spark):
    df = create_local_dataframe(
        spark, [(1.0, 5, 7), (2.0, 5, 8), (4.0, 5, 12)], "a double, b int, c bigint"
    )
    valid_df = usable_rows(df, df.columns)
    scaler = Scaler.fit(valid_df, df.columns)
    assembled_df = VectorAssembler(inputCols=df.columns, outputCol="v").transform(df)
    mllib_scaler = StandardScaler(withMean=True, inputCol="v", outputCol="z").fit(
        assembled_df
    )
    close([scaler.means, scaler.stds], [mllib_scaler.mean, mllib_scaler.std])
    vectors = [row.features for row in scaler.transform(valid_df).collect()]
    close(vectors, [row.z for row in mllib_scaler.transform(assembled_df).collect()])
    close(scaler.restore(vectors), df.collect())


def test_scaler_statistics_match_for_wide_and_narrow_tables(spark):
    df = spark.range(500).selectExpr(
        *(f"sin(id * {i}) + 0.1 AS x{i}" for i in range(40))
    )
    wide_scaler = Scaler.fit(df, df.columns)
    narrow_scaler = Scaler.fit(df, df.columns[::13])
    assert (wide_scaler.rows, wide_scaler.means[0], wide_scaler.stds[0]) == (
        500,
        0.1,
        0.0,
    )
    close(
        [wide_scaler.means[::13], wide_scaler.stds[::13]],
        [narrow_scaler.means, narrow_scaler.stds],
    )


@pytest.mark.parametrize("rows", [1, 1001])
def test_constant_column_scales_to_exactly_zero(spark, rows):
    df = spark.range(rows, numPartitions=7).selectExpr("0.1D AS x", "double(id) AS y")
    scaler = Scaler.fit(df, ["x"])
    assert (scaler.means, scaler.stds) == ([0.1], [0.0])
    assert scaler.transform(df).first().features == [0.0]
    assert pairwise_correlations(df, ["x", "y"]).first().correlation is None


@pytest.mark.parametrize(
    "rows", [[], [(math.nan,), (1.0,)], [(None,), (1.0,)], [(1e308,), (-1e308,)]]
)
def test_scaler_rejects_empty_input_missing_values_and_overflow(spark, rows):
    with pytest.raises(ValueError):
        Scaler.fit(create_local_dataframe(spark, rows, "x double"), ["x"])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "max_broadcast, join", [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, how, max_broadcast, join):
    join_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    df = spark.range(6000, numPartitions=6).selectExpr("id", join_key_expr)
    lookup_df = spark.range(50).selectExpr("id AS k", "-id AS v")
    joined_df = join_lookup(df, lookup_df, "k", how, max_broadcast)
    assert (
        joined_df.sort("id").collect()
        == df.join(lookup_df, "k", how).sort("id").collect()
    )
    assert join in explain_plan(joined_df)


def test_collect_and_pagination_respect_row_limits(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
    assert [
        [row.id for row in page] for page in iter_pages(spark.range(4), "id", 2)
    ] == [[0, 1], [2, 3]]
