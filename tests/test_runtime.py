from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest

from plumbline.plans.houses.preparation import training_table
from plumbline.plans.houses.sales import export_register
from plumbline.runtime import resolve_output_dir, run_concurrently, get_checkpoint_dir
from tests.support.compare import assert_rows_equal, collect_rows


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_failure_cancels_concurrent_actions(spark):
    long_running_df = spark.range(1 << 60).filter("hash(id) = 0")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, long_running_df.count, lambda: 1 / 0)
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]


@pytest.mark.parametrize(
    ("job", "key"), [(training_table, "house_id"), (export_register, "sort_no")]
)
def test_jobs_recover_from_lost_shuffle_output(spark, awkward_dir, job, key):
    expected = collect_rows(job(spark, awkward_dir))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_rows(job(spark, awkward_dir)))
        # Drop the shuffle output only three times, because Spark aborts a stage after its fourth failed attempt.
        for _ in range(3):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(future.result(), expected, key)
