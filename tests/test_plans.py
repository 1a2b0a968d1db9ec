"""Physical plans: pushdown, pruning, top-k operators and no row-at-a-time Python."""

import contextlib
import io
import os

import pytest

from murmuration.plans import archive as AR
from murmuration.plans import clickstream as CL
from murmuration.plans import posts as PO
from murmuration.plans import ratings as RA


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filter_reaches_the_scan(spark, tables):
    plan = _plan(CL.log_lines_containing(spark, tables))
    assert "PushedFilters: [IsNotNull(value), StringContains(value,b)]" in plan
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_projection_prunes_columns(spark, tables):
    assert "ReadSchema: struct<post_id:bigint,text:string>" in _plan(PO.post_texts(spark, tables))


def test_top_k_plans(spark, tables):
    assert "TakeOrderedAndProject" in _plan(AR.language_counts(spark, tables))
    assert "WindowGroupLimit" in _plan(PO.trending_hashtags_batch(spark, tables))
    assert "WindowGroupLimit" in _plan(RA.top_predictions_per_user(spark, tables))


@pytest.mark.parametrize(
    "job",
    [PO.trending_hashtags_batch, PO.hashtag_totals_sorted, RA.rmse_fixed_factors, CL.registration_visit_join, AR.read_archived_posts],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan
