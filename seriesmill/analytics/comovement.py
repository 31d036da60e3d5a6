"""Co-movement analysis: near-duplicate series, principal components and seasonality clusters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    count,
    get,
    last_day,
    lit,
    posexplode,
    sqrt,
    transform,
)

from seriesmill.functions.arrays import collect_sorted
from seriesmill.functions.calendar import format_month, parse_month_number, month_start
from seriesmill.operators.joins import materialize_lookup
from seriesmill.operators.kmeans import run_kmeans
from seriesmill.operators.monthly import monthly_changes
from seriesmill.operators.neighbours import find_similar_groups, find_similar_pairs
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.scratch import materialize

MIN_CORRELATION = 0.99
# Eigenvalues below this threshold are treated as floating-point noise.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-9


def _with_unit_vector(df: DataFrame, array_col: str) -> DataFrame:
    """Replace an array of exact values with a mean-centred unit `vector`, dropping rows with a constant array.

    The dot product of two such vectors is the Pearson correlation of the original arrays.
    """
    zero = lit(0.0)
    # Subtract the first element before casting to double to preserve small differences between large values.
    shifted = transform(array_col, lambda x: (x - get(array_col, 0)).cast("double"))
    df = with_columns_no_pushdown(
        df.filter(array_min(array_col) < array_max(array_col)), shifted=shifted
    )
    df = with_columns_no_pushdown(
        df,
        centre=aggregate("shifted", zero, lambda acc, x: acc + x)
        / array_size("shifted"),
    )
    centred = transform("shifted", lambda x: x - col("centre"))
    df = with_columns_no_pushdown(
        df, length=sqrt(aggregate(centred, zero, lambda acc, x: acc + x * x))
    )
    vector = transform(centred, lambda x: x / col("length"))
    return df.withColumn("vector", vector).drop(
        array_col, "shifted", "centre", "length"
    )


def _count_monthly_changes(first_month: str, last_month: str) -> int:
    return parse_month_number(last_month) - parse_month_number(first_month)


def build_movement_profiles(
    observations: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return each series' changes in monthly mean over the period as a unit `vector`, with its code as `id`.

    Series with missing months or constant changes are excluded.
    """
    start, end = (
        month_start(lit(parse_month_number(month)))
        for month in (first_month, last_month)
    )
    changes = monthly_changes(
        observations.filter(col("ref_date").between(start, last_day(end)))
    )
    series = changes.groupBy("series_code").agg(
        collect_sorted("month_no", "scaled_change").alias("changes")
    )
    complete_series = series.filter(
        array_size("changes") == _count_monthly_changes(first_month, last_month)
    )
    return _with_unit_vector(complete_series, "changes").withColumnRenamed(
        "series_code", "id"
    )


def find_correlated_pairs(
    observations: DataFrame,
    first_month: str,
    last_month: str,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return all series pairs whose monthly changes meet `min_correlation`, such as a series published twice."""
    profiles = build_movement_profiles(observations, first_month, last_month)
    pairs = find_similar_pairs(
        profiles, _count_monthly_changes(first_month, last_month), min_correlation
    )
    return pairs.toDF("series_a", "series_b", "correlation")


def find_correlated_groups(
    observations: DataFrame,
    first_month: str,
    last_month: str,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Label each series with the lowest code and the size of its connected component of correlated pairs."""
    profiles = build_movement_profiles(observations, first_month, last_month)
    members = materialize(
        find_similar_groups(
            profiles, _count_monthly_changes(first_month, last_month), min_correlation
        )
    )
    group_sizes = materialize_lookup(
        members.groupBy("group").agg(count("*").alias("group_size"))
    )
    return members.join(group_sizes, "group").selectExpr(
        "id as series_code", "group as group_code", "group_size"
    )


def compute_principal_components(
    observations: DataFrame, first_month: str, last_month: str, n_factors: int = 3
) -> DataFrame:
    """Return the leading principal components of the movement profiles and their explained variance ratios.

    Spark averages the outer products. Only the resulting month-by-month matrix is collected and decomposed.
    """
    n_changes = _count_monthly_changes(first_month, last_month)
    matrix_rows = (
        build_movement_profiles(observations, first_month, last_month)
        .select("vector", posexplode("vector").alias("row_no", "entry"))
        .groupBy("row_no")
        .agg(
            array(
                *(avg(col("entry") * col("vector")[i]) for i in range(n_changes))
            ).alias("products")
        )
        .collect()
    )
    matrix = np.zeros((n_changes, n_changes))
    for row_no, products in matrix_rows:
        matrix[row_no] = products
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    factors = []
    for eigenvalue, eigenvector in list(zip(eigenvalues, eigenvectors.T))[::-1][
        :n_factors
    ]:
        if eigenvalue >= _MIN_EXPLAINED_VARIANCE_RATIO:
            max_abs_idx = np.flatnonzero(
                np.abs(eigenvector) >= np.abs(eigenvector).max() - 1e-9
            )[0]
            entries = (eigenvector * np.sign(eigenvector[max_abs_idx])).tolist()
            factors.append(
                {
                    "factor_no": len(factors) + 1,
                    "entries": entries,
                    "explained_share": eigenvalue,
                }
            )
    schema = pa.schema(
        {
            "factor_no": pa.int32(),
            "entries": pa.list_(pa.float64()),
            "explained_share": pa.float64(),
        }
    )
    year_month = format_month(col("position") + parse_month_number(first_month) + 1)
    return (
        observations.sparkSession.createDataFrame(pa.Table.from_pylist(factors, schema))
        .select("*", posexplode("entries").alias("position", "factor_value"))
        .select(
            "factor_no",
            year_month.alias("year_month"),
            "factor_value",
            "explained_share",
        )
    )


def build_seasonal_profiles(observations: DataFrame) -> DataFrame:
    """Return the mean change per calendar month as a unit `vector`, for series with at least two changes in each."""
    series = (
        monthly_changes(observations)
        .groupBy("series_code", (col("month_no") % 12).alias("calendar_month"))
        .agg(count("*").alias("n_changes"), avg("scaled_change").alias("average"))
        .filter(col("n_changes") >= 2)
        .groupBy("series_code")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            collect_sorted("calendar_month", "average").alias("averages"),
        )
    )
    return _with_unit_vector(series.filter(array_size("averages") == 12), "averages")


def cluster_by_seasonality(observations: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster series by seasonal profile with k-means, independent of level and scale."""
    clustered = run_kmeans(
        materialize(build_seasonal_profiles(observations)), n_clusters
    )
    return clustered.select(
        "series_code", "n_changes", "cluster_no", "squared_distance"
    )
