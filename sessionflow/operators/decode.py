"""Decoding of page-view JSON into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions import json as J
from sessionflow.schema import PAYLOAD_COLUMNS

_DOC = "_doc"


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Adds the parsed VARIANT of ``text_col`` as ``_doc``.

    The parse sits behind a one-element ``explode`` so that filters on decoded fields
    cannot be pushed below it and copy the parse into every predicate.
    """
    text = F.col(text_col)
    doc = F.when(J.is_object_text(text), J.parse_document(text))
    return df.select("*", F.explode(F.array(doc)).alias(_DOC))


def _kind(value: str) -> Column:
    return J.json_type(F.col(value))


def decode_document(df: DataFrame, keep: list[str]) -> DataFrame:
    """Reads the payload fields of ``_doc`` in a few narrow projections.

    Each field's VARIANT and JSON type is computed once and then coerced, which keeps the
    generated code small.
    """
    doc = F.col(_DOC)
    fields = df.select(
        *keep,
        doc.isNotNull().alias("_parsed"),
        J.as_text(J.field(doc, "$.event_name")).alias("_event_name"),
        J.as_text(J.field(doc, "$.user_id")).alias("_user_id"),
        J.as_text(J.field(doc, "$.page_id")).alias("_page_id"),
        J.field(doc, "$.timestamp_ms").alias("_ts"),
        J.field(doc, "$.event_params").alias("_ep"),
    )
    typed = fields.select(*keep, "_parsed", "_event_name", "_user_id", "_page_id", "_ts", "_ep",
                          _kind("_ts").alias("_ts_kind"), _kind("_ep").alias("_ep_kind"))
    members = typed.select(
        *keep, "_parsed", "_event_name", "_user_id", "_page_id", "_ts", "_ts_kind", "_ep_kind",
        J.field(F.col("_ep"), "$.engaged_time").alias("_et"),
        J.as_text(J.field(F.col("_ep"), "$.page_title")).alias("_title"),
        J.as_text(J.field(F.col("_ep"), "$.traffic_source")).alias("_source"),
        J.field(F.col("_ep"), "$.test_event").alias("_te"),
    )
    member_kinds = members.select("*", _kind("_et").alias("_et_kind"), _kind("_te").alias("_te_kind"))
    coerced = member_kinds.select(
        *keep, "_parsed", "_event_name", "_user_id", "_page_id", "_ts_kind", "_ep_kind", "_ts",
        J.as_strict_long(F.col("_ts"), F.col("_ts_kind")).alias("_ts_value"),
        F.struct(
            J.as_lenient_long(F.col("_et"), F.col("_et_kind")).alias("engaged_time"),
            F.col("_title").alias("page_title"),
            F.col("_source").alias("traffic_source"),
            J.as_lenient_boolean(F.col("_te"), F.col("_te_kind")).alias("test_event"),
        ).alias("_params"),
    )
    bad_ts = J.is_bad_strict_long(F.col("_ts"), F.col("_ts_kind"), F.col("_ts_value"))
    checked = coerced.select("*", (F.col("_parsed") & ~F.coalesce(bad_ts, F.lit(False))).alias("_ok"))
    ok = F.col("_ok")
    return checked.select(
        *keep,
        ok.alias("decode_ok"),
        F.when(ok, F.col("_event_name")).alias("event_name"),
        F.when(ok, F.col("_user_id")).alias("user_id"),
        F.when(ok, F.col("_page_id")).alias("page_id"),
        F.when(ok, F.col("_ts_value")).alias("timestamp_ms"),
        F.when(ok & (F.col("_ep_kind") == "object"), F.col("_params")).alias("event_params"),
    )


def decode_payload(df: DataFrame, text_col: str = "value", keep_document: bool = False) -> DataFrame:
    """Adds decode_ok and the decoded payload columns to every row of ``df``.

    A row decodes when its text is one JSON object with no repeated field name and a
    readable timestamp_ms. Unknown fields are ignored. When decoding fails every payload
    column is null. ``keep_document`` keeps the parsed VARIANT as ``_doc``.
    """
    keep = [c for c in df.columns if c not in PAYLOAD_COLUMNS and c != "decode_ok"]
    if keep_document:
        keep = keep + [_DOC]
    return fence(decode_document(with_document(df, text_col), keep))


def fence(df: DataFrame) -> DataFrame:
    """Passes rows through a one-element generator.

    Filters and projections above the fence refer to its output columns, so the optimizer
    cannot inline the decoding expressions into them and evaluate them more than once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
