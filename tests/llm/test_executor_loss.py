"""Tests that results are unaffected by losing shuffle output mid-query or by the number of partitions."""

import pytest

from docloom.llm import queries
from tests.llm.corpora import data_dir
from tests.support import assert_rows, collect_rows, settings_changed
from tests.test_executor_loss import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        queries.domain_mix,
        queries.exact_duplicates,
        queries.warc_round_trip,
        queries.token_file_round_trip,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_huge, query):
    expected = collect_rows(query(spark, data_dir()))
    with settings_changed(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ), losing_shuffle_output(spark) as injected_losses:
        assert_rows(query(spark, data_dir()), expected)
    assert injected_losses
