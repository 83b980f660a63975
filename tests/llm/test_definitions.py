"""Tests that queries with an exactly specified result match their reference SQL definitions."""

import pytest

from tallygrid.llm.definitions import load_corpus_sql_definition
from tallygrid.llm.jaccard import near_duplicate_components
from tallygrid.llm.repeats import repeated_passage_removal
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("query", [near_duplicate_components, repeated_passage_removal])
def test_query_matches_sql_on_generated_corpus(spark, medium_shop, query):
    assert_matches_sql(
        query(spark, medium_shop),
        load_corpus_sql_definition(query.__name__),
        medium_shop,
    )
