"""The default-parameter rules pick what they say they pick."""

from collections import Counter

from callsight.operators import relations
from callsight.plans import defaults as D
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir


def test_default_rules_match_brute_force(spark):
    cat = Catalog(spark, data_dir("odd"))
    pairs = {(r["docid"], r["uri"]) for r in relations.representative_pairs(cat).collect()}
    calls = Counter(uri for _, uri in pairs)
    best = max(calls.values())
    assert D.busiest_company(cat) == min(u for u, n in calls.items() if n == best)

    profiles = cat.table("company_profiles").collect()
    members = {}
    for p in profiles:
        if p["vgi_sector_3"] is not None:
            members.setdefault(p["vgi_sector_3"], set()).add(p["uri"])
    top = max(len(v) for v in members.values())
    assert D.largest_sector(cat) == min(s for s, v in members.items() if len(v) == top)

    topics = Counter(r["name"] for r in cat.table("doc_topics").collect())
    top = max(topics.values())
    assert D.commonest_topic(cat) == min(n for n, c in topics.items() if c == top)

    sentences = Counter(r["docid"] for r in cat.table("sentences").collect())
    top = max(sentences.values())
    longest = min(d for d, c in sentences.items() if c == top)
    assert D.longest_call(cat) == longest

    reviews = [r for r in cat.table("sentence_reviews").collect()]
    on_call = Counter((r["user_name"], r["user_email"]) for r in reviews if r["doc_id"] == longest)
    pool = on_call or Counter((r["user_name"], r["user_email"]) for r in reviews)
    top = max(pool.values())
    expected = min((k for k, c in pool.items() if c == top), key=lambda k: (k[1], k[0]))
    assert D.busiest_reviewer(cat, longest) == expected
    assert D.company_prefix("http://kg.example.net/company/quorvant_meridian_holdings") == "quorvant"
