"""Declared schemas of the transcript tables and the columns that the delivered ones promise to fill.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "docs": _schema(
        ("docid", _L), ("title", _S), ("docdatetime", _TS), ("collectdatetime", _TS), ("sentiment", _D)
    ),
    "relationships": _schema(
        ("docid", _L), ("objectentityid", _L), ("model", _S), ("predicatelabel", _S)
    ),
    "doc_entities": _schema(("docid", _L), ("entityid", _L), ("label", _S), ("uri", _S)),
    "subsidiary_paths": _schema(("docid", _L), ("uripath", _S)),
    "doc_topics": _schema(
        ("docid", _L), ("name", _S), ("score", _D), ("startsentenceid", _L), ("endsentenceid", _L)
    ),
    "doc_scores": _schema(("docid", _L), ("scoretype", _S), ("score", _S)),
    "sections": _schema(
        ("docid", _L), ("sectionid", _L), ("title", _S), ("type", _S), ("startoffsetmillis", _L)
    ),
    "sentences": _schema(
        ("docid", _L), ("sectionid", _L), ("sentenceid", _L), ("text", _S), ("startoffset", _L)
    ),
    "sentence_scores": _schema(
        ("docid", _L), ("sectionid", _L), ("sentenceid", _L),
        ("modelname", _S), ("scoretype", _S), ("score", _S),
    ),
    "intrinsic_events": _schema(("docid", _L), ("label", _S), ("class", _S), ("confidence", _D)),
    "company_profiles": _schema(
        ("uri", _S), ("entityid", _L), ("ticker", _S), ("region", _S), ("ig_hy", _S),
        ("vgi_sector_1", _S), ("vgi_sector_2", _S), ("vgi_sector_3", _S),
        ("indices", T.ArrayType(_S, True)), ("tickers", T.ArrayType(_S, True)),
    ),
    "sentence_reviews": _schema(
        ("review_id", _S), ("user_name", _S), ("user_email", _S), ("doc_id", _L),
        ("section_id", _L), ("sentence_id", _L), ("is_correct", T.BooleanType()),
        ("correction", _S), ("reviewed_at", _TS),
    ),
    "section_speakers": _schema(("docid", _L), ("sectionid", _L), ("entityid", _L), ("name", _S), ("role", _S)),
    "annotated_phrases": _schema(("phrase_id", _L), ("text", _S), ("labels", T.ArrayType(_S, True))),
}

# Columns each table promises never to leave null; a null there makes a row bad.
REQUIRED: dict[str, tuple[str, ...]] = {
    "docs": ("docid", "collectdatetime"),
    "relationships": ("docid", "objectentityid", "model", "predicatelabel"),
    "doc_entities": ("docid", "entityid", "label"),
    "subsidiary_paths": ("docid", "uripath"),
    "doc_topics": ("docid", "name", "startsentenceid", "endsentenceid"),
    "doc_scores": ("docid", "scoretype"),
    "sections": ("docid", "sectionid", "startoffsetmillis"),
    "sentences": ("docid", "sectionid", "sentenceid", "startoffset"),
    "sentence_scores": ("docid", "sectionid", "sentenceid", "modelname", "scoretype"),
    "intrinsic_events": ("docid", "label", "class"),
    "company_profiles": ("uri", "entityid"),
    "sentence_reviews": (
        "review_id", "user_name", "user_email", "doc_id", "section_id", "sentence_id", "reviewed_at",
    ),
}

# Tables whose rows must point at a call present in docs.
CALL_REFERENCING = ("sections", "sentences")

# Tables that curation checks and writes.
TABLES: tuple[str, ...] = tuple(REQUIRED)
