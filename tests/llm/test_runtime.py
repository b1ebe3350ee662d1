"""Test operator cleanup, batching of groups, and work distribution under key skew."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from formsift.llm import routing
from formsift.llm.blocks import Blocks
from formsift.llm.routing import LookupRequests, Router
from formsift.llm.runtime import map_small_groups, scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_scratch_deletes_tables_and_restores_config_on_failure(spark):
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    with pytest.raises(OSError, match="made-up"), scratch(spark) as store:
        scratch_file = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
        raise OSError("made-up failure")
    assert (
        not scratch_file.exists()
        and spark.conf.get(_SHUFFLE_CLEANUP_KEY) == original_value
    )


def test_groups_are_not_split_across_batches(spark_at_scale):
    df = spark_at_scale.range(6400).select(F.floor(F.sqrt("id")).alias("key"))

    def compute_group_sizes(batch, group_offsets):
        return batch["key"].take(group_offsets[:-1]), np.diff(group_offsets)

    actual = map_small_groups(
        df, "key", compute_group_sizes, "key long, size long"
    ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(80)]


def test_relays_pre_aggregate_hot_key_requests(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 4)
    df = spark.range(0, 200, 1, 2).select("id", F.lit("0123456789").alias("text"))
    with scratch(spark) as store:
        blocks = Blocks.stored(df, store, block_bytes=10)
        router = Router.of(blocks, 100, "long", np.add)
        requests = router.ask(
            blocks, lambda _: LookupRequests(*np.array([[13], [42], [1]]))
        )
        routed_requests = router.routed(requests, store).questions.collect()
    assert len(routed_requests) == router.buckets_per_relay == 5
    assert {(row.bucket, *row["keys"]) for row in routed_requests} == {(13, 42)}
    assert sum(row.weights[0] for row in routed_requests) == 200
