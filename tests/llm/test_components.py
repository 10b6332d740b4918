"""Connected components against links whose components are known."""

import random

import pytest

from roofline.llm import components as cc


def linked(spark, parts):
    """Chains and stars of known members, dealt over many partitions."""
    rng = random.Random(1)
    want, links = {}, []
    for k in range(12):
        ids = rng.sample(range(1000 * k, 1000 * k + 1000), 40)
        links += zip(ids, ids[1:]) if k % 2 else [(ids[0], i) for i in ids[1:]]
        want |= {i: min(ids) for i in ids if i != min(ids)}
    rng.shuffle(links)
    return spark.createDataFrame(links, "x long, y long").repartition(parts), want


@pytest.mark.parametrize("task_links", [250_000, 100])
def test_smallest_member_names_each_component(spark, monkeypatch, task_links):
    monkeypatch.setattr(cc, "TASK_LINKS", task_links)
    links, want = linked(spark, 30)
    assert sorted(map(tuple, cc.components(links).collect())) == sorted(want.items())


def test_no_links(spark):
    assert cc.components(linked(spark, 3)[0].where("x < 0")).count() == 0


def test_few_links_in_many_partitions_need_few_jobs(spark):
    """Links that fit one task are not passed on round by round."""
    links, _ = linked(spark, 30)
    spark.sparkContext.setJobGroup("few-links", "components")
    try:
        cc.components(links)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
