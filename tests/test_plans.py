"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

from reviewflow.plans import answers, catalog, feed, upsert
from tests.rows import plan_text


def test_month_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = plan_text(answers.top_movies(spark, small_dir))
    assert "PushedFilters: [IsNotNull(reviewDateTime), GreaterThanOrEqual(reviewDateTime" in plan
    assert "ReadSchema: struct<asin:string,reviewDateTime:timestamp,overall:double>" in plan


def test_feed_jobs_prune_columns(spark, small_dir):
    plan = plan_text(feed.offset_audit(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_no_python_or_cartesian_products(spark, small_dir):
    for job in [feed.latest_review, upsert.relational_upsert, upsert.index_upsert, catalog.enrich_reviews,
                answers.monthly_answers, feed.late_review_records, upsert.contract_check]:
        plan = plan_text(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_every_month_ranking_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(answers.top_movies_every_month(spark, small_dir))
    assert "WindowGroupLimit" in plan
