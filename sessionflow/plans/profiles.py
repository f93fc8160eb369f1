"""Payload profiles: unknown fields and fields sent missing or with the wrong JSON type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions import json as J
from sessionflow.operators.decode import decode_payload
from sessionflow.schema import RECORD_ID
from sessionflow.sources.tables import read_records

# Known fields of the payload and of its event_params object.
TOP_FIELDS = ["event_name", "user_id", "page_id", "timestamp_ms", "event_params"]
PARAM_FIELDS = ["engaged_time", "page_title", "traffic_source", "test_event"]

# The JSON type each field is expected to have.
EXPECTED_TYPE = {
    "event_name": "string",
    "user_id": "string",
    "page_id": "string",
    "timestamp_ms": "integer",
    "event_params": "object",
    "event_params.engaged_time": "integer",
    "event_params.page_title": "string",
    "event_params.traffic_source": "string",
    "event_params.test_event": "boolean",
}


def decoded_documents(records: DataFrame) -> DataFrame:
    """Decodable records, one per (kafka_partition, kafka_offset), with their parsed VARIANT."""
    decoded = decode_payload(records.select(*RECORD_ID, "value"), "value", keep_document=True)
    return decoded.where("decode_ok").select(*RECORD_ID, "_doc").dropDuplicates(RECORD_ID)


def unknown_fields(docs: DataFrame) -> DataFrame:
    """(record id, field_path) for every field name the event schema does not know."""
    top = docs.select(*RECORD_ID, F.explode(F.map_keys(F.try_variant_get("_doc", "$", "map<string,variant>"))).alias("name"))
    top = top.where(~F.col("name").isin(*TOP_FIELDS)).select(*RECORD_ID, F.col("name").alias("field_path"))
    params = docs.select(
        *RECORD_ID,
        F.explode(F.map_keys(F.try_variant_get(J.field(F.col("_doc"), "$.event_params"), "$", "map<string,variant>"))).alias("name"),
    )
    params = params.where(~F.col("name").isin(*PARAM_FIELDS)).select(
        *RECORD_ID, F.concat(F.lit("event_params."), F.col("name")).alias("field_path")
    )
    return top.unionByName(params)


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names producers send that the event schema does not know, with record counts."""
    docs = decoded_documents(read_records(spark, tables_dir))
    return unknown_fields(docs).groupBy("field_path").agg(F.count(F.lit(1)).alias("records"))


def field_kinds(docs: DataFrame) -> DataFrame:
    """One row per decodable record and known field: the field's JSON type, or null if absent."""
    doc = F.col("_doc")
    params = J.field(doc, "$.event_params")
    kinds = docs.select(
        *[J.json_type(J.field(doc, f"$.{name}")).alias(name) for name in TOP_FIELDS],
        *[J.json_type(J.field(params, f"$.{name}")).alias(f"event_params.{name}") for name in PARAM_FIELDS],
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in EXPECTED_TYPE)
    stacked = kinds.select(F.col("event_params").alias("_params_kind"), F.expr(f"stack({len(EXPECTED_TYPE)}, {pairs}) as (field, kind)"))
    is_member = F.col("field").startswith("event_params.")
    return stacked.where(~is_member | (F.col("_params_kind") == "object")).select("field", "kind")


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload field: records counted, missing (absent or null) and sent with a wrong type."""
    kinds = field_kinds(decoded_documents(read_records(spark, tables_dir)))
    expected = F.create_map(*[x for name, kind in EXPECTED_TYPE.items() for x in (F.lit(name), F.lit(kind))])
    missing = F.col("kind").isNull() | (F.col("kind") == "null")
    wrong = ~missing & (F.col("kind") != expected[F.col("field")])
    return kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(missing).alias("missing"),
        F.count_if(wrong).alias("wrong_type"),
    )
