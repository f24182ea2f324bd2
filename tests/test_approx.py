"""Approximate jobs stay inside their stated error bounds."""

import os

import duckdb
import pytest

from formline.plans import cleaning, form


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_split_date_rank_error_within_half_a_percent(spark, data_root, name):
    d = os.path.join(data_root, name)
    split = form.approx_split_date(spark, d).first().split_date
    n, below, upto = duckdb.connect().execute(
        f"SELECT count(*), count(*) FILTER (WHERE match_date < DATE '{split}'), "
        f"count(*) FILTER (WHERE match_date <= DATE '{split}') "
        f"FROM read_parquet('{d}/fixture_log.parquet') WHERE match_date IS NOT NULL").fetchone()
    assert below <= 0.905 * n and upto >= 0.895 * n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_name_estimates_within_two_percent(spark, data_root, name):
    d = os.path.join(data_root, name)
    got = cleaning.approx_distinct_names(spark, d).first()
    opponents, clubs = duckdb.connect().execute(
        f"SELECT count(DISTINCT coalesce(a.canonical, f.opponent)), count(DISTINCT f.club) "
        f"FROM read_parquet('{d}/fixture_log.parquet') f "
        f"LEFT JOIN read_parquet('{d}/name_aliases.parquet') a ON f.opponent = a.alias").fetchone()
    assert abs(got.opponents - opponents) <= 0.02 * opponents
    assert abs(got.clubs - clubs) <= 0.02 * clubs
