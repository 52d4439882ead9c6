"""Runnable analytics: each job takes (spark, data_root) plus optional parameters.

A job opens the catalog at ``data_root``, fills any parameter left out from the rule
in ``defaults`` and returns the lazy result of its analytic. Parameters passed in are used as given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.operators import (
    classifier, companies, docview, events, heatmap, history, keywords, mentions, relations, reviews, scores, sentiment,
    similarity, speakers, topics, wording,
)
from callsight.plans import dashboard
from callsight.plans import defaults as D
from callsight.session import checkpoint_root
from callsight.sinks import read_json_records, shared_table_path, write_json_records, write_table
from callsight.sources import curate
from callsight.sources.catalog import Catalog
from callsight.stored import shared_tables


def _company(cat: Catalog, uri: str | None) -> str:
    return uri if uri is not None else (D.busiest_company(cat) or "")


def _sector(cat: Catalog, sector: str | None) -> str:
    return sector if sector is not None else (D.largest_sector(cat) or "")


def _topic(cat: Catalog, topic: str | None) -> str:
    return topic if topic is not None else (D.commonest_topic(cat) or "")


# ---------------------------------------------------------------- topics


def topic_difference_by_frequency(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_difference_by_frequency(cat, _company(cat, uri))


def topic_difference_by_score(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_difference_by_score(cat, _company(cat, uri))


def all_company_topic_differences(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Compute the differences for every company, write them partitioned by company
    bucket for the dashboard, and return the written table."""
    path = output or shared_table_path(spark, "all_company_topic_differences", root)
    dashboard.write_by_company(topics.all_company_topic_differences(Catalog(spark, root)), path)
    return spark.read.parquet(path).select("uri", "name", "qa_freq", "md_freq", "diff", "direction")


def top_topics_by_section_frequency(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.top_topics_by_section_frequency(cat, _company(cat, uri))


def top_topics_by_section_score(spark: SparkSession, root: str, uri: str | None = None,
                                labels: dict[str, str] | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.top_topics_by_section_score(cat, _company(cat, uri), labels)


def topic_importance_over_time(spark: SparkSession, root: str, uri: str | None = None, topic: str | None = None,
                               as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_importance_over_time(cat, _company(cat, uri), _topic(cat, topic), as_of)


def trending_topics(spark: SparkSession, root: str, sector: str | None = None, days: int = 360,
                    as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.trending_topics(cat, _sector(cat, sector), days, as_of)


def all_sector_trending_topics(spark: SparkSession, root: str, days: int = 360, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return topics.all_sector_trending_topics(Catalog(spark, root), days, as_of)


def topic_change(spark: SparkSession, root: str, sector: str | None = None, days: int = 360,
                 as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_change(cat, _sector(cat, sector), days, as_of)


def topic_frequency_over_time(spark: SparkSession, root: str, topic: str | None = None, sector: str | None = None,
                              days: int = 1600, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_frequency_over_time(cat, _topic(cat, topic), _sector(cat, sector), days, as_of)


def sector_top_topics_by_score(spark: SparkSession, root: str, sector: str | None = None,
                               as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.sector_top_topics_by_score(cat, _sector(cat, sector), as_of)


def topic_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_value_counts(Catalog(spark, root))


def approx_topic_company_reach(spark: SparkSession, root: str) -> DataFrame:
    return topics.approx_topic_company_reach(Catalog(spark, root))


def sentence_topic_spans(spark: SparkSession, root: str) -> DataFrame:
    return topics.sentence_topic_spans(Catalog(spark, root))


def topic_section_score_side_by_side(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_section_score_side_by_side(cat, _company(cat, uri))


def topic_sentence_sentiment(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return topics.topic_sentence_sentiment(cat, _topic(cat, topic))


# ---------------------------------------------------------------- events


def company_top_events(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return events.company_top_events(cat, _company(cat, uri))


def top_event_classes_by_section(spark: SparkSession, root: str, uri: str | None = None,
                                 labels: dict[str, str] | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return events.top_event_classes_by_section(cat, _company(cat, uri), labels)


def sector_event_class_share(spark: SparkSession, root: str) -> DataFrame:
    return events.sector_event_class_share(Catalog(spark, root))


# ---------------------------------------------------------------- sentiment


def peer_sentiment_series(spark: SparkSession, root: str, uris: list[str] | None = None,
                          as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    peers = relations.sector_uris(cat, _sector(cat, None)) if uris is None else uris
    return sentiment.peer_sentiment_series(cat, peers, as_of)


def company_theme_view(spark: SparkSession, root: str, uri: str | None = None, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.company_theme_view(cat, _company(cat, uri), as_of)


def all_company_theme_views(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return sentiment.all_company_theme_views(Catalog(spark, root), as_of)


def sector_vs_market_sentiment(spark: SparkSession, root: str, sector: str | None = None, days: int = 700,
                               as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.sector_vs_market_sentiment(cat, _sector(cat, sector), days, as_of)


def sector_sentiment_zscore(spark: SparkSession, root: str, sector: str | None = None,
                            selected: list[str] | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.sector_sentiment_zscore(cat, _sector(cat, sector), selected)


def all_sector_sentiment_zscores(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.all_sector_sentiment_zscores(Catalog(spark, root))


def sector_evasiveness_zscore(spark: SparkSession, root: str, sector: str | None = None,
                              selected: list[str] | None = None, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.sector_evasiveness_zscore(cat, _sector(cat, sector), as_of, selected)


def all_sector_evasiveness_zscores(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return sentiment.all_sector_evasiveness_zscores(Catalog(spark, root), as_of)


def sector_mean_sentiment_centred(spark: SparkSession, root: str, sector: str | None = None,
                                  as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.sector_mean_sentiment_centred(cat, _sector(cat, sector), as_of)


def sector_inverse_readability_centred(spark: SparkSession, root: str, sector: str | None = None,
                                       as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    cat = Catalog(spark, root)
    return sentiment.sector_inverse_readability_centred(cat, _sector(cat, sector), as_of)


def company_quarter_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.company_quarter_sentiment(Catalog(spark, root))


def call_qa_md_gap(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.call_qa_md_gap(Catalog(spark, root))


def sector_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sector_sentiment_quantiles(Catalog(spark, root))


# ---------------------------------------------------------------- shared relations


def company_documents(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The call -> company relation as a stored table, written unless there is one for the present files.

    Later jobs over the same root find and read it by themselves, until the raw tables change. ``output`` defaults
    to a folder under spark.checkpoint.dir.
    """
    return _shared(Catalog(spark, root), "company_documents", ["relationships", "doc_entities"], output,
                   lambda cat, path: write_table(relations.company_documents(cat), path, sort_by=["docid"]))


def _shared(cat: Catalog, name: str, made_from: list[str], output: str | None,
            write: Callable[[Catalog, str], object]) -> DataFrame:
    return cat.spark.read.parquet(_shared_folder(cat, name, made_from, output, write))


def _shared_folder(cat: Catalog, name: str, made_from: list[str], output: str | None,
                   write: Callable[[Catalog, str], object]) -> str:
    """The folder of something stored for all jobs; ``write`` makes it if the files it depends on are new."""
    tables, source = shared_tables(cat.spark, cat.root), cat.source(*made_from)
    path = None if output else tables.folder(name, lambda: source)
    if path is None:
        path = output or shared_table_path(cat.spark, name, cat.root)
        write(cat, path)
        tables.put(name, path, source)
    return path


def section_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return relations.section_sentiment(Catalog(spark, root))


def call_category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return relations.call_category_sentiment(Catalog(spark, root))


# ---------------------------------------------------------------- companies


def resolve_company(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    if prefix is None:
        prefix = D.company_prefix(_company(cat, None))
    return companies.resolve_company(cat, prefix)


def company_label_candidates(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    if prefix is None:
        prefix = D.company_prefix(_company(cat, None))
    return companies.company_label_candidates(cat, prefix)


def company_names(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_names(Catalog(spark, root))


def company_name_forms(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_name_forms(Catalog(spark, root))


def sector_peers(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return companies.sector_peers(cat, _company(cat, uri))


def available_calls(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return companies.available_calls(cat, _company(cat, uri))


def company_index_membership(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_index_membership(Catalog(spark, root))


def company_listing_pairs(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_listing_pairs(Catalog(spark, root))


def company_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return companies.company_alias_groups(Catalog(spark, root))


# ---------------------------------------------------------------- keywords


def entity_label_mentions_by_day(spark: SparkSession, root: str, pattern: str = D.DEFAULT_LABEL_PATTERN,
                                 cutoff: str = D.DEFAULT_CUTOFF, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return keywords.entity_label_mentions_by_day(Catalog(spark, root), pattern, as_of, cutoff)


def keyword_mentions_by_month(spark: SparkSession, root: str, word: str = D.DEFAULT_KEYWORD,
                              as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return keywords.keyword_mentions_by_month(Catalog(spark, root), word, as_of)


def approx_keyword_doc_counts(spark: SparkSession, root: str, word: str = D.DEFAULT_KEYWORD) -> DataFrame:
    return keywords.approx_keyword_doc_counts(Catalog(spark, root), word)


def sentence_keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    return keywords.sentence_keyword_flags(Catalog(spark, root))


# ---------------------------------------------------------------- per-call tables


def document_score_values(spark: SparkSession, root: str) -> DataFrame:
    return scores.document_score_values(Catalog(spark, root))


def sentence_score_values(spark: SparkSession, root: str) -> DataFrame:
    return scores.sentence_score_values(Catalog(spark, root))


def effective_call_dates(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    return scores.effective_call_dates(Catalog(spark, root), as_of)


def call_section_mix(spark: SparkSession, root: str) -> DataFrame:
    return scores.call_section_mix(Catalog(spark, root))


def call_annotation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return scores.call_annotation_coverage(Catalog(spark, root))


# ---------------------------------------------------------------- heatmaps


def index_call_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return heatmap.index_call_sentiment(Catalog(spark, root))


def rated_call_rows(spark: SparkSession, root: str) -> DataFrame:
    return heatmap.rated_call_rows(Catalog(spark, root))


def heatmap_sector_row(spark: SparkSession, root: str, uris: list[str] | None = None,
                       category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                       end_year: int = D.DEFAULT_END_YEAR) -> DataFrame:
    cat = Catalog(spark, root)
    members = relations.sector_uris(cat, _sector(cat, None)) if uris is None else uris
    return heatmap.heatmap_sector_row(cat, members, category, start_year, end_year)


def _heatmap_args(level: str, category: str, start_year: int, end_year: int, region: str, ig_hy: str) -> dict:
    return dict(level=level, category=category, start_year=start_year, end_year=end_year, region=region, ig_hy=ig_hy)


def _display_records(spark: SparkSession, df: DataFrame, name: str, root: str, output: str | None) -> DataFrame:
    """Write rows as JSON records for display and return the written records."""
    path = output or shared_table_path(spark, name, root)
    write_json_records(df, path)
    return spark.read.schema(df.schema).json(path)


def heatmap_by_sector(spark: SparkSession, root: str, level: str = D.DEFAULT_LEVEL,
                      category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                      end_year: int = D.DEFAULT_END_YEAR, region: str = D.DEFAULT_REGION,
                      ig_hy: str = D.DEFAULT_RATING, output: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    rows = heatmap.heatmap_by_sector(cat, **_heatmap_args(level, category, start_year, end_year, region, ig_hy))
    return _display_records(spark, rows, "heatmap_by_sector", root, output)


def _sector_value(cat: Catalog, level: str, region: str, ig_hy: str, value: str | None) -> str:
    return value if value is not None else (D.largest_rated_sector(cat, level, region, ig_hy) or "")


def heatmap_by_company(spark: SparkSession, root: str, level: str = D.DEFAULT_LEVEL, sector_value: str | None = None,
                       category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                       end_year: int = D.DEFAULT_END_YEAR, region: str = D.DEFAULT_REGION,
                       ig_hy: str = D.DEFAULT_RATING) -> DataFrame:
    cat = Catalog(spark, root)
    value = _sector_value(cat, level, region, ig_hy, sector_value)
    return heatmap.heatmap_by_company(cat, sector_value=value,
                                      **_heatmap_args(level, category, start_year, end_year, region, ig_hy))


def heatmap_yoy_strict(spark: SparkSession, root: str, level: str = D.DEFAULT_LEVEL, sector_value: str | None = None,
                       category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                       end_year: int = D.DEFAULT_END_YEAR, region: str = D.DEFAULT_REGION,
                       ig_hy: str = D.DEFAULT_RATING) -> DataFrame:
    cat = Catalog(spark, root)
    value = _sector_value(cat, level, region, ig_hy, sector_value)
    return heatmap.heatmap_yoy_strict(cat, sector_value=value,
                                      **_heatmap_args(level, category, start_year, end_year, region, ig_hy))


def heatmap_view(spark: SparkSession, root: str, level: str = D.DEFAULT_LEVEL, sector_value: str | None = None,
                 category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                 end_year: int = D.DEFAULT_END_YEAR, region: str = D.DEFAULT_REGION,
                 ig_hy: str = D.DEFAULT_RATING, output: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    rows = heatmap.heatmap_view(cat, sector_value=sector_value,
                                **_heatmap_args(level, category, start_year, end_year, region, ig_hy))
    return _display_records(spark, rows, "heatmap_view", root, output)


def heatmap_wide_matrix(spark: SparkSession, root: str, level: str = D.DEFAULT_LEVEL,
                        category: str = D.DEFAULT_CATEGORY, start_year: int = D.DEFAULT_START_YEAR,
                        end_year: int = D.DEFAULT_END_YEAR, region: str = D.DEFAULT_REGION,
                        ig_hy: str = D.DEFAULT_RATING) -> DataFrame:
    """The sector heatmap pivoted to a quarter x sector matrix and melted back to long rows."""
    cat = Catalog(spark, root)
    rows = heatmap.heatmap_view(cat, **_heatmap_args(level, category, start_year, end_year, region, ig_hy))
    wide = heatmap.pivot_wide(rows.select("quarter", "entity", "vader"))
    return heatmap.melt_long(wide).select("entity", "quarter", "vader")


def heatmap_base_cells(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Materialise the base cells as a table partitioned by quarter and return the table."""
    cat = Catalog(spark, root)
    cells = heatmap.heatmap_base_cells(cat)
    path = output or shared_table_path(spark, "heatmap_base_cells", root)
    write_table(cells, path, partition_by=["quarter"])
    stored = spark.read.parquet(path)
    return stored.select("uri", F.col("quarter").cast("string").alias("quarter"), "category",
                         "n_calls", "n_scored", "vader")


def all_company_heatmaps(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the finished heatmaps of all companies, one folder for each level and sector, and return them."""
    path = output or shared_table_path(spark, "company_heatmaps", root)
    found = heatmap.all_company_heatmaps(Catalog(spark, root))
    write_table(found.hint("rebalance", "level", "sector"), path, partition_by=["level", "sector"])
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


# ---------------------------------------------------------------- reviews and document view


def _call_and_reviewer(cat: Catalog, docid: int | None, user_name: str | None, user_email: str | None):
    if docid is None:
        docid = D.longest_call(cat) or 0
    if user_name is None or user_email is None:
        user_name, user_email = D.busiest_reviewer(cat, docid) or ("", "")
    return docid, user_name, user_email


def latest_sentence_reviews(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Upsert every review record into the merged review table and return the table."""
    cat = Catalog(spark, root)
    table = reviews.ReviewTable(spark, table_path or shared_table_path(spark, "sentence_review_table", root))
    table.upsert(cat.table("sentence_reviews"))
    return table.current()


def review_agreement_by_user(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_agreement_by_user(Catalog(spark, root))


def sentence_review_lookup(spark: SparkSession, root: str, user_name: str | None = None,
                           user_email: str | None = None, doc_id: int | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    doc_id, user_name, user_email = _call_and_reviewer(cat, doc_id, user_name, user_email)
    return reviews.sentence_review_lookup(cat, user_name, user_email, doc_id)


def document_view(spark: SparkSession, root: str, docid: int | None = None, user_name: str | None = None,
                  user_email: str | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    docid, user_name, user_email = _call_and_reviewer(cat, docid, user_name, user_email)
    return docview.document_view(cat, docid, user_name, user_email)


def _classifier(cat: Catalog) -> str:
    """The saved sentence classifier; trained first if there is none for the present phrases."""
    return _shared_folder(cat, "sentence_classifier", ["annotated_phrases"], None, classifier.train_and_save)


def document_view_relabelled(spark: SparkSession, root: str, docid: int | None = None, user_name: str | None = None,
                             user_email: str | None = None, classify=None) -> DataFrame:
    cat = Catalog(spark, root)
    docid, user_name, user_email = _call_and_reviewer(cat, docid, user_name, user_email)
    return docview.document_view_relabelled(cat, docid, user_name, user_email, classify or _classifier(cat))


def sentence_sentiment_labels(spark: SparkSession, root: str, classify=None) -> DataFrame:
    cat = Catalog(spark, root)
    return docview.sentence_sentiment_labels(cat, classify or _classifier(cat))


def own_model_call_tone(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Label every sentence with the trained classifier, store the labels for other jobs, and set each call's
    tone beside the vendor's sentiment."""
    cat = Catalog(spark, root)
    labels = _shared(cat, "sentence_labels", ["annotated_phrases", "sentences"], output,
                     lambda cat, path: write_table(docview.sentence_labels(cat, _classifier(cat)), path))
    return docview.call_tone(cat, labels)


# ---------------------------------------------------------------- curation


def curate_transcript_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Curate the twelve raw tables under ``output`` and return the per-table summary."""
    checkpoint_root(spark)
    out = output or shared_table_path(spark, "curated", root)
    return curate.curate_transcript_tables(Catalog(spark, root), out)


# ---------------------------------------------------------------- similarity


def _paragraph_index(cat: Catalog, index_path: str | None) -> str:
    """The folder of a stored index: the one given, or a new index of the catalog's calls."""
    if index_path is None:
        index_path = shared_table_path(cat.spark, "paragraph_index", cat.root)
        similarity.build_paragraph_index(cat, index_path)
    return index_path


def paragraph_similarity(spark: SparkSession, root: str, docid: int | None = None, sectionid: int | None = None,
                         text: str | None = None, k: int = 20, index_path: str | None = None) -> DataFrame:
    """The paragraphs most similar to a text or to one paragraph, by default the first of the longest call."""
    cat = Catalog(spark, root)
    index = _paragraph_index(cat, index_path)
    if text is not None:
        return similarity.similar_to_text(spark, index, text, k)
    if docid is None or sectionid is None:
        docid = D.longest_call(cat) or 0
        sectionid = D.first_section(cat, docid) or 0
    return similarity.similar_to_call(spark, index, docid, k, sectionid).select(
        F.col("match_docid").alias("docid"), F.col("match_sectionid").alias("sectionid"), "similarity", "rank")


def paragraph_index_search(spark: SparkSession, root: str, docid: int | None = None, k: int = 10,
                           index_path: str | None = None) -> DataFrame:
    """What was said before: paragraphs like each one of a call, by default of the latest call."""
    cat = Catalog(spark, root)
    index = _paragraph_index(cat, index_path)
    return similarity.similar_to_call(spark, index, D.latest_call(cat) if docid is None else docid, k)


def paragraph_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write all paragraphs as JSON records and return the records."""
    found = speakers.paragraphs(Catalog(spark, root))
    path = output or shared_table_path(spark, "paragraphs", root)
    write_json_records(found, path)
    return read_json_records(spark, path, found.schema)


# ---------------------------------------------------------------- companies and speakers compared


def speaker_answer_balance(spark: SparkSession, root: str) -> DataFrame:
    return speakers.speaker_answer_balance(Catalog(spark, root))


def earnings_watchlist(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF, days: int = 100) -> DataFrame:
    return history.earnings_watchlist(Catalog(spark, root), as_of, days)


def company_month_history(spark: SparkSession, root: str, first: str = "2015-01", last: str = "2024-12") -> DataFrame:
    return history.company_month_history(Catalog(spark, root), first, last)


def executive_moves(spark: SparkSession, root: str) -> DataFrame:
    return speakers.executive_moves(Catalog(spark, root))


def question_coverage(spark: SparkSession, root: str) -> DataFrame:
    return wording.question_coverage(Catalog(spark, root))


def call_text_change(spark: SparkSession, root: str) -> DataFrame:
    return wording.call_text_change(Catalog(spark, root))


def event_sentiment_study(spark: SparkSession, root: str) -> DataFrame:
    return history.event_sentiment_study(Catalog(spark, root))


def company_mention_rank(spark: SparkSession, root: str) -> DataFrame:
    return mentions.company_mention_rank(Catalog(spark, root))


def train_sentence_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train and save the classifier unless it is there; returns its labels for the held-out phrases."""
    cat = Catalog(spark, root)
    path = _shared_folder(cat, "sentence_classifier", ["annotated_phrases"], output, classifier.train_and_save)
    return classifier.held_out_labels(cat, path)


SENTENCES_BY_ROLE = """
SELECT year(d.docdatetime) AS Call_Year, p.role AS Role, count(*) AS Sentences
FROM (SELECT DISTINCT docid, docdatetime FROM docs WHERE docdatetime >= :since) d
JOIN (SELECT DISTINCT docid, sectionid, sentenceid FROM sentences) s ON s.docid = d.docid
JOIN (SELECT DISTINCT docid, sectionid, role FROM section_speakers) p ON p.docid = s.docid AND p.sectionid = s.sectionid
GROUP BY ALL
"""


def catalog_sql(spark: SparkSession, root: str, statement: str = SENTENCES_BY_ROLE, **parameters) -> DataFrame:
    """Run a SQL statement over all tables, by default the sentences spoken per year and role."""
    if statement == SENTENCES_BY_ROLE:
        parameters = {"since": D.DEFAULT_CUTOFF, **parameters}
    return Catalog(spark, root).sql(statement, **parameters)


# ---------------------------------------------------------------- dashboard


def dashboard_refresh(spark: SparkSession, root: str, output: str | None = None,
                      as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Precompute and write every dashboard table; returns (output, path, rows)."""
    out = output or shared_table_path(spark, "dashboard", root)
    return dashboard.refresh_dashboard(Catalog(spark, root), out, as_of)


def company_topic_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.company_topic_sentiment_trend(Catalog(spark, root))


def sector_readability_trend(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sector_readability_trend(Catalog(spark, root))


def call_answer_balance(spark: SparkSession, root: str) -> DataFrame:
    return scores.call_answer_balance(Catalog(spark, root))


def company_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    return events.company_event_timeline(Catalog(spark, root))


def company_guidance_mentions(spark: SparkSession, root: str) -> DataFrame:
    return keywords.company_guidance_mentions(Catalog(spark, root))


def sector_topic_share_shift(spark: SparkSession, root: str) -> DataFrame:
    return topics.sector_topic_share_shift(Catalog(spark, root))
