"""Landed request bodies: parse them against a declared schema, quarantine the rest.

Each landed record holds one HTTP body as posted. A record is valid when the
body is one JSON object whose ``run_id`` is a JSON integer within 64 bits,
whose ``jobBizId`` and ``appName`` are strings, null or absent, and whose
``async`` is a boolean, null or absent; other fields are ignored. Bodies are
parsed once into Spark's VARIANT type, which keeps each value's JSON type, so
a quoted number or a fraction can be told from an integer without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from jobtrail.functions.text import is_blank
from jobtrail.schemas import REQUEST_RECORDS

# Name given to a request that arrives without an application name.
DEFAULT_APP_NAME = "bd-spark-dap-job"

# Declared schema of a request body. requestText is optional text: any other
# JSON type is read as null rather than rejected.
REQUEST_BODY = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("jobBizId", StringType(), True),
        StructField("appName", StringType(), True),
        StructField("async", BooleanType(), True),
        StructField("requestText", StringType(), True),
    ]
)
_REQUIRED = {"run_id"}
_LENIENT = {"requestText"}

# JSON type of a value as VARIANT reports it, for each declared Spark type.
_VARIANT_TYPE = {LongType(): "BIGINT", StringType(): "STRING", BooleanType(): "BOOLEAN"}


def _field_kind(v: Column, name: str) -> Column:
    """'absent', 'null' or the VARIANT type name of a top-level field."""
    value = F.variant_get(v, f"$.{name}", "variant")
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .otherwise(F.schema_of_variant(value))
    )


def _text_form(kind: Column, text: Column) -> Column:
    """How a text field arrived: absent, null, empty, blank or filled.

    A value of another JSON type (a number, say) counts as filled.
    """
    return (
        F.when(kind == "absent", F.lit("absent"))
        .when(kind == "null", F.lit("null"))
        .when(kind != "STRING", F.lit("filled"))
        .when(text == "", F.lit("empty"))
        .when(is_blank(text), F.lit("blank"))
        .otherwise(F.lit("filled"))
    )


def _parsed_text(text: str) -> Column:
    """A generator of ``_list`` and ``_whole``, which tell what JSON value a text is.

    try_parse_json stops after the first complete value, so text after it would go unseen. Inside
    brackets and inside braces such text is an error or a second element: no text can close both
    early.
    """
    return F.inline(
        F.array(
            F.struct(
                F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_list"),
                F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}"))).isNotNull().alias("_whole"),
            )
        )
    )


def _is_object(value: Column) -> Column:
    """Whether a text parsed by ``_parsed_text``, whose first value is given, is one JSON object."""
    single = F.try_variant_get("_list", "$[1]", "variant").isNull()
    return F.coalesce(
        value.isNotNull() & F.col("_whole") & single & F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False)
    )


def classify_request_records(records: DataFrame) -> DataFrame:
    """Every landed record with its typed fields and why it is invalid, if it is.

    Columns: record_id, received_at, body, reason (null for a valid record,
    else 'not_json', 'no_run_id' or 'bad_field'), run_id, job_biz_id,
    app_name_sent (appName as sent), app_name (defaulted), is_async,
    request_text, operator (null unless it is text), and the arrival form of each field
    (``<field>_form``).
    """
    # The parsed body and the field types are produced by generators (inline of
    # a one-element array). Filters on a generator's output cannot be pushed
    # below it, so the validity filter that follows does not inline the parse
    # into itself: each body is parsed once and each field typed once.
    parsed = records.select(
        "record_id",
        "received_at",
        "body",
        _parsed_text("body"),
    ).select(
        "record_id", "received_at", "body", "_whole", "_list",
        F.try_variant_get("_list", "$[0]", "variant").alias("_v"),
    )
    v = F.col("_v")
    is_object = _is_object(v)
    kinds = {f.name: _field_kind(v, f.name) for f in REQUEST_BODY.fields}
    typed = F.struct(
        is_object.alias("_is_object"), *[k.alias(f"_{name}_kind") for name, k in kinds.items()]
    )
    df = parsed.select("record_id", "received_at", "body", "_v", F.inline(F.array(typed)))

    def kind(name: str) -> Column:
        return F.col(f"_{name}_kind")

    def typed_ok(field: StructField) -> Column:
        ok = kind(field.name) == _VARIANT_TYPE[field.dataType]
        if field.name not in _REQUIRED:
            ok = ok | kind(field.name).isin("absent", "null")
        return ok

    run_id_ok = typed_ok(REQUEST_BODY["run_id"])
    fields_ok = F.lit(True)
    for field in REQUEST_BODY.fields:
        if field.name not in _REQUIRED and field.name not in _LENIENT:
            fields_ok = fields_ok & typed_ok(field)
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(~run_id_ok, F.lit("no_run_id"))
        .when(~fields_ok, F.lit("bad_field"))
    )

    def text(name: str) -> Column:
        return F.when(
            kind(name) == "STRING", F.try_variant_get(F.col("_v"), f"$.{name}", "string")
        )

    app_sent = text("appName")
    out = df.select(
        "record_id",
        "received_at",
        "body",
        reason.alias("reason"),
        F.try_variant_get(F.col("_v"), "$.run_id", "bigint").alias("run_id"),
        text("jobBizId").alias("job_biz_id"),
        app_sent.alias("app_name_sent"),
        F.when(F.coalesce(app_sent, F.lit("")) == "", F.lit(DEFAULT_APP_NAME))
        .otherwise(app_sent)
        .alias("app_name"),
        F.coalesce(
            F.when(kind("async") == "BOOLEAN", F.try_variant_get(F.col("_v"), "$.async", "boolean")),
            F.lit(False),
        ).alias("is_async"),
        text("requestText").alias("request_text"),
        F.when(_field_kind(v, "operator") == "STRING", F.try_variant_get(v, "$.operator", "string")).alias("operator"),
        _text_form(kind("jobBizId"), text("jobBizId")).alias("jobBizId_form"),
        _text_form(kind("appName"), app_sent).alias("appName_form"),
        F.when(kind("async").isin("absent", "null"), kind("async"))
        .otherwise(F.lit("filled"))
        .alias("async_form"),
        _text_form(kind("requestText"), text("requestText")).alias("requestText_form"),
    )
    return out.withColumn(
        "run_id", F.when(F.col("reason").isNull(), F.col("run_id"))
    )


REQUEST_COLUMNS = [
    "run_id",
    "job_biz_id",
    "app_name",
    "is_async",
    "request_text",
    "record_id",
]


def parse_requests(records: DataFrame, keep_sent_name: bool = False, keep_operator: bool = False) -> DataFrame:
    """One typed request per run, from its valid record with the smallest record_id.

    Duplicate landings of a request (same body, later record) never replace
    the first one. The choice is an aggregate with map-side combining, so a run
    landed many times costs no more than one row per map task in the shuffle.
    """
    classified = classify_request_records(records).where(F.col("reason").isNull())
    payload = ["job_biz_id", "app_name", "is_async", "request_text", "record_id"]
    if keep_sent_name:
        payload.append("app_name_sent")
    if keep_operator:
        payload.append("operator")
    first = classified.groupBy("run_id").agg(
        F.min_by(F.struct(*payload), F.col("record_id")).alias("r")
    )
    return first.select("run_id", *[F.col(f"r.{c}").alias(c) for c in payload])


def request_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot become requests, copied exactly, with the reason."""
    return classify_request_records(records).where(F.col("reason").isNotNull()).select(
        "record_id", "received_at", "body", "reason"
    )


def read_request_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Request records from text files with one JSON object a line, and the lines that hold none.

    A line must be one object with ``record_id`` (an integer), ``received_at`` (an ISO 8601 time,
    UTC if it names no zone) and ``body`` (the posted text as a string); other fields are ignored.
    Returns the records in the request_records layout, and (path, line) of every other line that
    is not empty. How lines are dealt over files makes no difference to the records.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.col("value") != "")
    parsed = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"), _parsed_text("value"))
    value = F.try_variant_get("_list", "$[0]", "variant")
    field = lambda name, kind: F.when(_field_kind(value, name) == _VARIANT_TYPE[kind], F.try_variant_get(value, f"$.{name}", kind.simpleString()))
    received = field("received_at", StringType())
    received = F.when(received.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), received).otherwise(F.concat(received, F.lit("Z")))
    fields = F.struct(
        field("record_id", LongType()).alias("record_id"), received.try_cast("timestamp").alias("received_at"), field("body", StringType()).alias("body")
    )
    # A generator, so that filters on its result don't parse the line again.
    rows = parsed.select("path", "line", F.inline(F.array(F.struct(F.when(_is_object(value), fields).alias("r")))))
    whole = F.col("r.record_id").isNotNull() & F.col("r.received_at").isNotNull() & F.col("r.body").isNotNull()
    whole = F.coalesce(whole, F.lit(False))
    return rows.where(whole).select("r.*"), rows.where(~whole).select("path", "line")


def read_job_requests(spark: SparkSession, path: str, files: bool = False) -> DataFrame:
    """Read landed request records at ``path`` and parse them into one typed request per run.

    ``path`` is a Parquet table in the request_records layout, or with ``files`` a folder of text
    files with one JSON object a line (see ``read_request_files``).
    """
    records = read_request_files(spark, path)[0] if files else spark.read.schema(REQUEST_RECORDS).parquet(path)
    return parse_requests(records)
