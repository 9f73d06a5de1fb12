"""Tests for jobs on the sample corpus: parity with their SQL definitions, and properties SQL can't express."""

import zlib
from html import unescape

import pytest
from pyspark.sql import functions as F

from meterhouse.definitions import build_definition_query
from meterhouse.llm import queries
from tests.comparing import assert_results_equal, run_sql


@pytest.fixture
def source(sample_data):
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "job", [queries.near_duplicate_components, queries.removed_repeats]
)
def test_job_matches_sql_definition(spark, source, job):
    assert_results_equal(
        job(spark, source), run_sql(source, build_definition_query(job.__name__))
    )


def test_language_model_fits_only_training_fold_and_beats_baseline_on_held_out_fold(
    spark, source
):
    scores = queries.language_model_scores(spark, source).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_page_texts_extracts_article_content(spark, source):
    article_text = F.regexp_replace(
        F.regexp_extract("html", "(?s)<article>(.*)</article>", 1), "<[^>]*>", " "
    )
    pages_df = queries.read_table(spark, source, "pages").select(
        "page_id", article_text.alias("article")
    )
    for page in queries.page_texts(spark, source).join(pages_df, "page_id").collect():
        assert page.text.split() == unescape(page.article).split()
