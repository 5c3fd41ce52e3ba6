"""Physical plan shapes: scans read only the needed columns, aggregations
shuffle once, top-k never sorts everything, and no Python UDF runs where the
built-in functions suffice."""

from __future__ import annotations

from quarry.plans import weather, wiki, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_station_means_single_shuffle_no_python(spark, data_dir):
    plan = _plan(weather.station_tmax_means(spark, f"{data_dir}/sf0.001"))
    assert _exchanges(plan) == 1
    assert "Python" not in plan and "ReadSchema: struct<line:string>" in plan


def test_word_count_single_shuffle_no_python(spark, data_dir):
    plan = _plan(words.word_count(spark, f"{data_dir}/sf0.001"))
    assert _exchanges(plan) == 1 and "Python" not in plan


def test_top_k_is_a_per_task_top_k(spark, data_dir):
    for df in (words.top_words(spark, f"{data_dir}/sf0.001"), weather.top_warmest_stations(spark, f"{data_dir}/sf0.001")):
        assert "TakeOrderedAndProject" in _plan(df)


def test_top_k_per_year_trims_before_the_shuffle(spark, data_dir):
    plan = _plan(weather.hottest_days_per_year(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_station_join_sees_per_station_rows(spark, data_dir):
    plan = _plan(weather.country_tmax_means(spark, f"{data_dir}/sf0.001"))
    join = plan.index("Join")
    assert "HashAggregate" in plan[join:]  # readings are aggregated below the join


def test_link_reports_parse_once(spark, data_dir):
    for q in (wiki.page_in_degree, wiki.red_links, wiki.pages_without_inlinks, wiki.reciprocal_links, wiki.build_adjacency):
        plan = _plan(q(spark, f"{data_dir}/sf0.001"))
        assert plan.count("FileScan parquet") == 1 and "Join" not in plan, q.__name__


def test_daily_range_aggregates_once(spark, data_dir):
    plan = _plan(weather.daily_temperature_range(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1 and _exchanges(plan) == 1 and "Join" not in plan
