"""Tests for job execution: predicate pushdown, shuffles, caching and executor loss."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from skytypes.functions import blocks
from skytypes.jobs import JOBS
from skytypes.operators.kmeans.lloyd import Run, run_lloyd
from skytypes.operators.kmeans.points import PointSet
from skytypes.plans.common import standardized_points, read_usable_readings
from tests import awkward
from tests.brute_force import read_center_set, close, lloyd, standardize, values
from tests.comparing import explain_plan

ARCHIVE_FITS = [
    "kmeans_cluster_stability",
    "kmeans_cost_by_round",
    "kmeans_elbow_curve",
    "kmeans_holdout_cost",
    "network_weather_clusters",
]


def cached_rdds(spark):
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


def test_null_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "IsNotNull(crew)" in explain_plan(
        JOBS["drop_incomplete_rows"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        "convert_wind_to_mph",
        "field_feature_vectors",
        "standardize_archive",
        "standardize_per_station",
        "assign_nearest_center",
        "label_incomplete_readings",
    ],
)
def test_row_wise_transforms_do_not_shuffle(spark, sample_dir, job):
    assert " Exchange" not in explain_plan(JOBS[job](spark, sample_dir))


def test_fit_recovers_from_cache_loss(spark, sample_dir):
    existing_rdds = cached_rdds(spark)
    evicted_rdds = []

    def evict_cache(run):
        for rdd_id, rdd in cached_rdds(spark).items():
            if run.iterations == 2 and rdd_id not in existing_rdds:
                evicted_rdds.append(rdd.unpersist(True))

    initial_centers = read_center_set(sample_dir, "base")
    with standardized_points(read_usable_readings(spark, sample_dir)) as (_, points):
        (result,) = run_lloyd(
            points,
            [Run(initial_centers, max_iterations=4)],
            after_iteration=evict_cache,
        )
    assert evicted_rdds
    close(
        result.centers, lloyd(standardize(values(sample_dir)), initial_centers, 4)[-1]
    )


def test_large_cached_partition_is_sent_to_python_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    vectors_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "array_repeat(double(id), 7) AS features"
    )
    with PointSet.of(vectors_df, 7).cached() as points:
        batch_sizes = [
            row.size
            for row in points.frame.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert sum(batch_sizes) > 400_000 * 7 * 8 and max(batch_sizes) < 6_000_000


@pytest.mark.parametrize("job", ARCHIVE_FITS)
def test_fit_limits_cached_row_size(spark, tmp_path, monkeypatch, job):
    max_row_bytes = []
    original_totals = PointSet.totals

    def spy_on_totals(points, measures):
        if not max_row_bytes:
            max_row_bytes.extend(points.frame.selectExpr("max(length(points))").first())
        return original_totals(points, measures)

    monkeypatch.setattr(PointSet, "totals", spy_on_totals)
    rows = [
        awkward.make_reading(i, 92, awkward.DST_GAP_TIME, [float(i % 2)] * 7)
        for i in range(300)
    ]
    JOBS[job](spark, awkward.write_tables(tmp_path, readings=rows))
    assert 0 < max_row_bytes[0] <= 512


def test_single_group_batches_are_not_buffered():
    batches = iter([pa.record_batch([[0], [[3.0]]], ["grp", "features"])] * 3)
    next(blocks.from_vectors(batches, 1))
    assert len(list(batches)) == 2


@pytest.mark.parametrize("width", [1, 7, 100])
def test_packed_points_preserve_groups_after_rebatching(width):
    groups = [5] * 100 + [1, 2, 5, 5] * 50
    vectors = np.arange(300.0 * width).reshape(-1, width).tolist()
    pack = blocks.make_packing_task(blocks.from_vectors, width)
    packed = pack(pa.table([groups, vectors], ["grp", "features"]).to_batches(100))
    rebatched = pa.Table.from_batches(packed).combine_chunks().to_batches(4)
    unpacked = blocks.from_packed(rebatched, width)
    actual = [
        (group, vector) for group, points in unpacked for vector in points.T.tolist()
    ]
    assert sorted(actual) == sorted(zip(groups, vectors))


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = blocks.make_totals_task(
        blocks.from_vectors, 1, [(np.zeros((1, 1)), 0, None, True)]
    )
    script = (
        "import pickle, sys, pyarrow as pa;"
        "task = pickle.load(sys.stdin.buffer);"
        "print(next(task([pa.record_batch([[0], [[3.0]]], ['grp', 'features'])]))[2][0].as_py());"
        "assert 'skytypes' not in sys.modules"
    )
    command = [sys.executable, "-I", "-c", script]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert stdout.strip() == b"[1.0, 9.0, 0.0, 3.0]"
