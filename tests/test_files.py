"""CSV and JSON deliveries read into catalog-shaped tables."""

import json
import os
import tempfile

from callsight.operators.companies import company_index_membership
from callsight.operators.reviews import latest_sentence_reviews
from callsight.sources.catalog import Catalog
from callsight.sources.files import read_company_csv, read_review_json


def test_company_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up companies for the test.
    with open(os.path.join(folder, "companies.csv"), "w") as f:
        f.write("URI,entityid,ticker,region,IG_HY,vgi_sector_1,vgi_sector_2,vgi_sector_3,indices,tickers\n")
        f.write("http://kg.example.net/company/acme_0000001,1,ACME,US,IG,Tech,Tech - Soft,Soft Core,SPX;RUA,US:NYSE:ACME;GB:LSE:ACM\n")
        f.write("http://kg.example.net/company/blank_0000002,2,BLK,EU,,Tech,Tech - Soft,Soft Core,,\n")
    df = read_company_csv(spark, folder)
    rows = {r["uri"].rsplit("/", 1)[-1]: r for r in df.collect()}
    assert rows["acme_0000001"]["indices"] == ["SPX", "RUA"]
    assert rows["acme_0000001"]["tickers"] == ["US:NYSE:ACME", "GB:LSE:ACM"]
    assert rows["blank_0000002"]["ig_hy"] is None and rows["blank_0000002"]["indices"] is None
    cat = Catalog(spark, folder, {"company_profiles": df})
    members = sorted((r["index_member"], r["ticker"]) for r in company_index_membership(cat).collect())
    assert members == [("RUA", "ACME"), ("SPX", "ACME")]


def test_review_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up review records for the test.
    records = [
        {"review_id": "a1", "user_name": "Ann", "user_email": "ann@example.org", "doc_id": 5, "section_id": 1,
         "sentence_id": 2, "is_correct": False, "correction": " Neutral ", "reviewed_at": "2021-03-01T10:00:00"},
        {"review_id": "a2", "user_name": "Ann", "user_email": "ann@example.org", "doc_id": 5, "section_id": 1,
         "sentence_id": 2, "is_correct": True, "correction": None, "reviewed_at": "2021-03-02T10:00:00"},
    ]
    with open(os.path.join(folder, "reviews.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    df = read_review_json(spark, folder)
    cat = Catalog(spark, folder, {"sentence_reviews": df})
    (row,) = latest_sentence_reviews(cat).collect()
    assert row["review_id"] == "a2" and row["review_count"] == 2 and row["is_correct"] is True
