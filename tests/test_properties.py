"""Laws the analytics obey, and the physical plans they are meant to get."""

import math

from pyspark.sql import functions as F

from callsight.operators import docview, events, heatmap, relations, sentiment, topics
from callsight.plans import defaults as D
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir

ROOT = "sf0.01"


def _cat(spark, name=ROOT):
    return Catalog(spark, data_dir(name))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_swapping_sections_negates_score_difference(spark):
    cat = _cat(spark)
    uri = D.busiest_company(cat)
    a = {r["name"]: r["diff"] for r in topics.topic_difference_by_score(cat, uri).collect()}
    b = {r["name"]: r["diff"] for r in topics.topic_difference_by_score(cat, uri, "Management Discussion", "Q&A").collect()}
    assert a.keys() == b.keys() and a
    assert all(math.isclose(a[k], -b[k], abs_tol=1e-12) for k in a)


def test_sector_zscores_are_standardised(spark):
    rows = sentiment.all_sector_sentiment_zscores(_cat(spark, "sf0.1")).collect()
    by_sector = {}
    for r in rows:
        by_sector.setdefault(r["sector"], []).append(r["z"])
    checked = 0
    for zs in by_sector.values():
        if len(zs) >= 2 and all(z is not None for z in zs):
            mean = sum(zs) / len(zs)
            sd = math.sqrt(sum((z - mean) ** 2 for z in zs) / (len(zs) - 1))
            assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9
            checked += 1
    assert checked > 0


def test_centred_values_sum_to_zero(spark):
    cat = _cat(spark)
    rows = sentiment.sector_mean_sentiment_centred(cat, D.largest_sector(cat), D.DEFAULT_AS_OF).collect()
    assert rows and abs(sum(r["centred"] for r in rows)) < 1e-9


def test_shares_sum_to_one(spark):
    cat = _cat(spark)
    assert abs(sum(r["share"] for r in topics.topic_value_counts(cat).collect()) - 1) < 1e-9
    per_sector = {}
    for r in events.sector_event_class_share(cat).collect():
        per_sector[r["sector"]] = per_sector.get(r["sector"], 0) + r["share"]
    assert per_sector and all(abs(v - 1) < 1e-9 for v in per_sector.values())


def test_single_company_filter_removes_the_outer_join(spark):
    cat = _cat(spark)
    plan = _plan(relations.representative_pairs(cat, D.busiest_company(cat)))
    assert "LeftOuter" not in plan
    assert "PushedFilters: [IsNotNull(uri), EqualTo(uri," in plan


def test_heatmap_plans_have_no_cartesian_product(spark):
    cat = _cat(spark)
    for df in (
        heatmap.heatmap_by_sector(cat, "vgi_sector_1", "Q", 2016, 2024, "US", "IG"),
        heatmap.heatmap_by_company(cat, "vgi_sector_1", "x", "Q", 2016, 2024, "US", "IG"),
    ):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_document_view_pushes_the_call_filter_into_the_scans(spark):
    cat = _cat(spark)
    plan = _plan(docview.document_view(cat, 299999001, "u", "e"))
    assert plan.count("EqualTo(docid,299999001)") >= 3


def test_span_join_is_bucketed_not_nested_loop(spark):
    plan = _plan(topics.sentence_topic_spans(_cat(spark)))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark):
    cat = _cat(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = topics.all_sector_trending_topics(cat, 360, D.DEFAULT_AS_OF).collect()
            out.append(sorted((r["sector"], r["name"], round(r["topic_frequency"], 9)) for r in rows))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_company_alias_groups_share_ids_across_shared_labels(spark):
    from callsight.operators.companies import company_alias_groups, normalised_label

    cat = _cat(spark, "odd")
    groups = {r["uri"]: r["group_id"] for r in company_alias_groups(cat).collect()}
    edges = (
        cat.table("doc_entities").filter(F.col("uri").startswith("http://kg.example.net/company/"))
        .select("uri", normalised_label().alias("label")).distinct().collect()
    )
    by_label = {}
    for e in edges:
        by_label.setdefault(e["label"], set()).add(e["uri"])
    for uris in by_label.values():
        assert len({groups[u] for u in uris}) == 1


def test_same_call_spans_are_a_subset_of_any_call_spans(spark):
    cat = _cat(spark, "sf0.001")
    uri = D.busiest_company(cat)
    theta = {r["topic_name"] for r in topics.topic_section_score_side_by_side(cat, uri).collect()}
    same = topics.topic_section_score_side_by_side(cat, uri, same_call=True).collect()
    assert {r["topic_name"] for r in same} <= theta
    # Brute force for the same-call variant.
    secs = cat.table("sections").collect()
    sents = cat.table("sentences").collect()
    spans = cat.table("doc_topics").collect()
    calls = {r["docid"] for r in relations.representative_pairs(cat, uri).collect()}
    acc = {}
    for s in (s for s in secs if s["docid"] in calls):
        for t in (t for t in sents if t["docid"] == s["docid"] and t["startoffset"] == s["startoffsetmillis"]):
            for p in (p for p in spans if p["docid"] == t["docid"]
                      and p["startsentenceid"] <= t["sentenceid"] <= p["endsentenceid"]):
                qa, md = acc.setdefault(p["name"], ([], []))
                if p["score"] is not None and s["type"] in ("Q", "A"):
                    qa.append(p["score"])
                if p["score"] is not None and s["type"] == "MD":
                    md.append(p["score"])
    got = {r["topic_name"]: r["qa_score"] for r in same}
    assert got.keys() == acc.keys()
    for name, (qa, _) in acc.items():
        expected = sum(qa) / len(qa) if qa else None
        assert (got[name] is None and expected is None) or math.isclose(got[name], expected)


def test_theme_view_mean_option_compares_means(spark):
    cat = _cat(spark)
    uri = D.busiest_company(cat)
    as_sum = {r["present_name"]: r for r in sentiment.company_theme_view(cat, uri, D.DEFAULT_AS_OF).collect()}
    as_avg = {r["present_name"]: r for r in sentiment.company_theme_view(cat, uri, D.DEFAULT_AS_OF, "avg").collect()}
    assert as_sum.keys() == as_avg.keys()
    for name, r in as_avg.items():
        if name is not None and r["present_sentiment"] is not None:
            assert abs(r["present_sentiment"]) <= 1 + 1e-9  # a mean of sentiments stays in [-1, 1]
            assert r["past_sentiment"] == as_sum[name]["past_sentiment"]


def test_without_fan_out_counts_topic_rows_once_per_call(spark):
    cat = _cat(spark, "sf0.001")
    uri = D.busiest_company(cat)
    got = {r["name"]: r["qa_freq"] for r in topics.topic_difference_by_frequency(cat, uri, fan_out=False).collect()}
    fan = {r["name"]: r["qa_freq"] for r in topics.topic_difference_by_frequency(cat, uri).collect()}
    assert got.keys() == fan.keys() and all(got[k] <= fan[k] for k in got)
    # Brute force: per (date, name), topic rows of calls that have a Q&A section and a score row.
    calls = {r["docid"] for r in relations.representative_pairs(cat, uri).collect()}
    docs = {r["docid"]: (r["docdatetime"].date() if r["docdatetime"] else None) for r in cat.table("docs").collect()}
    has_scores = {r["docid"] for r in cat.table("doc_scores").collect()}
    has_qa = {r["docid"] for r in cat.table("sections").collect() if r["title"] == "Q&A"}
    daily = {}
    for t in cat.table("doc_topics").collect():
        d = t["docid"]
        if d in calls and d in docs and d in has_scores and d in has_qa:
            key = (docs[d], t["name"])
            daily[key] = daily.get(key, 0) + 1
    per_name = {}
    for (_, name), c in daily.items():
        per_name.setdefault(name, []).append(c)
    for name, v in got.items():
        assert math.isclose(v, sum(per_name[name]) / len(per_name[name]))
