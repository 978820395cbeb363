"""Queries over landed request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.plans.inputs import RunInputs
from jobtrail.sources.requests import REQUEST_COLUMNS
from jobtrail.sources.requests import request_quarantine as quarantine_records


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One typed request per run, from its first valid landed record."""
    return RunInputs(spark, folder).requests.select(*REQUEST_COLUMNS)


def request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records that cannot become requests, with the reason."""
    return quarantine_records(RunInputs(spark, folder).request_records)


def resolve_job_key(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger key of every requested run and where it came from."""
    return RunInputs(spark, folder).requests.select("run_id", "work_order_code", "key_source")


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose valid request landed more than once, and whether the copies agree."""
    valid = RunInputs(spark, folder).classified_records.where(F.col("reason").isNull())
    agg = valid.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_id").alias("first_record_id"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return agg.where(F.col("records") >= 2)


REQUEST_FIELDS = ["jobBizId", "appName", "async", "requestText"]


def request_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each request field arrives: absent, null, empty, blank or filled."""
    valid = RunInputs(spark, folder).classified_records.where(F.col("reason").isNull())
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(f"{name}_form").alias("form"))
                for name in REQUEST_FIELDS
            ]
        )
    )
    forms = valid.select(pairs.alias("p")).select("p.field", "p.form")
    return forms.groupBy("field", "form").agg(F.count(F.lit(1)).alias("records"))


def shared_job_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders served by two or more requested runs."""
    requests = RunInputs(spark, folder).requests
    agg = requests.groupBy("work_order_code").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.when(F.col("key_source") != "biz_id", True)).alias("fallback_runs"),
    )
    return agg.where(F.col("runs") >= 2)
