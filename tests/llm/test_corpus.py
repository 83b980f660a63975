"""Tests that Python tasks process large partitions in bounded batches without dropping rows."""

import pytest
from pyspark.sql.functions import lit

from tallygrid.llm.corpus import BATCH_BYTES, map_groups, map_texts, apply_text_udf

TEXT_BYTES, N_TEXTS = 100_000, 200
TEXTS_PER_BATCH = BATCH_BYTES // TEXT_BYTES + 1


@pytest.fixture
def long_texts(spark):
    return spark.range(N_TEXTS, numPartitions=1).select(
        lit(0).alias("key"), lit("x" * TEXT_BYTES).alias("text")
    )


def test_map_texts_limits_batch_size(long_texts):
    sizes = [
        row.n
        for row in map_texts(
            long_texts, lambda batch: {"n": [len(batch)]}, "n long"
        ).collect()
    ]
    assert sum(sizes) == N_TEXTS and max(sizes) == TEXTS_PER_BATCH


def test_apply_text_udf_limits_batch_size(spark, long_texts):
    batch_size_col = apply_text_udf(
        spark, lambda texts: [len(texts)] * len(texts), "long", long_texts.text
    )
    sizes = [size for (size,) in long_texts.select(batch_size_col).collect()]
    assert len(sizes) == N_TEXTS and max(sizes) == TEXTS_PER_BATCH


def test_map_groups_does_not_split_large_group(long_texts):
    assert map_groups(
        long_texts, ["key"], lambda group: {"n": [len(group)]}, "n long"
    ).collect() == [(N_TEXTS,)]
