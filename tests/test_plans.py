"""Plan shape: no single-partition exchanges, Python only where pages are read,
and results that do not depend on partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from formline.operators.extract import read_pages
from formline.operators.page_store import PageStore
from formline.operators.rolling import rolling_means
from formline.plans import cleaning, form, pages
from formline.sources.tables import web_captures


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [form.rolling_form, form.row_numbering, form.time_order,
                                 form.chronological_split, cleaning.opponent_codes,
                                 cleaning.repeated_log_rows])
def test_log_jobs_stay_distributed_and_in_the_jvm(spark, sf_0_01, job):
    plan = _plan(job(spark, sf_0_01))
    assert "SinglePartition" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_only_page_reading_runs_python(spark, sf_0_01):
    reading = _plan(pages.fixtures_rows(read_pages(web_captures(spark, sf_0_01))))
    assert "MapInArrow" in reading
    for plan in (reading, _plan(pages.fixtures_tables(spark, sf_0_01))):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf_0_01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(PageStore(web_captures(spark, sf_0_01).where(pages.is_club_page())).latest())
    scan = plan[plan.index("PushedFilters"):]
    # The status test and the page-kind filter on url both reach the Parquet scan,
    # below the per-URL aggregate.
    assert "EqualTo(http_status,200)" in scan and "StringContains(url,/en/squads/)" in scan


def test_rolling_does_not_depend_on_partitioning(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 30), i,
             rnd.choice([None, float("nan"), 1.0, 2.5, 4.0])) for i in range(300)]
    order = [F.col("d").asc(), F.col("id").asc()]
    results = []
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "club string, d long, id long, v double").repartition(parts)
        out = rolling_means(df, "club", order, ["v"], 4, block_rows=17)
        results.append(sorted((r.id, r.v_lagged, r.v_rolling) for r in out.collect()))
    assert results[0] == results[1] == results[2]
