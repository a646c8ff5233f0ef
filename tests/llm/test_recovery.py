"""Job results must survive the loss of executor shuffle files and cached blocks."""

import pytest

from skytypes.llm import jobs
from tests.comparing import assert_same_rows


def simulate_executor_data_loss(spark) -> None:
    """Drop all shuffle outputs and cached RDDs. In local mode, the only executor ID is "driver"."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.fixture
def loss_after_each_checkpoint(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_data_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_data_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_data_loss)


@pytest.mark.usefixtures("loss_after_each_checkpoint")
@pytest.mark.parametrize(
    "job",
    [
        jobs.license_mentions,
        jobs.packed_pieces,
        jobs.nearest_embeddings,
        jobs.url_verdicts,
        jobs.near_duplicate_classes,
        jobs.page_texts,
        jobs.quality_verdicts,
        jobs.language_model_scores,
        jobs.toxicity_scores,
    ],
)
def test_result_is_unchanged_after_executor_data_loss(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    expected_rows = result_df.collect()
    simulate_executor_data_loss(spark)
    assert expected_rows
    assert_same_rows(result_df.collect(), expected_rows)
