"""The database exports that requests ask for.

A request's text ends in the export that it launches, in the form
``, tables=[<t1>,<t2>,...], where=dt>='<date>', batchSize=<n>}``: all rows of those tables
from that date on. Runs that ask for the same table and date share one export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.status import FINISHED

EXPORT_REQUEST = (
    r", tables=\[([A-Za-z0-9_,]+)\], where=dt>='([0-9]{4}-[0-9]{2}-[0-9]{2})', batchSize=[0-9]+\}\z"
)


def _asked(requests: DataFrame) -> DataFrame:
    """The tables and first date that each request text asks for; both null if it has another form."""
    names = F.split(F.regexp_extract("request_text", EXPORT_REQUEST, 1), ",")
    since = F.regexp_extract("request_text", EXPORT_REQUEST, 2).try_cast("date")
    fits = since.isNotNull() & ~F.array_contains(names, "")
    return requests.select("*", F.when(fits, F.array_distinct(names)).alias("tables"), F.when(fits, since).alias("since"))


def table_access(requests: DataFrame, runs: DataFrame, final: DataFrame) -> DataFrame:
    """How often each operator's runs asked for each table, and how many of them finished.

    ``requests`` has run_id, operator and request_text, ``runs`` run_id and launched_at, and
    ``final`` run_id and job_status. Runs whose request states no valid export count under a null
    table, and those without an operator under a null one. Columns: operator, table_name, runs,
    finished, first_at and last_at (launch times).
    """
    asked = _asked(requests.select("run_id", "operator", "request_text")).select("run_id", "operator", "tables")
    done = final.select("run_id", (F.col("job_status") == FINISHED).alias("done"))
    launched = runs.select("run_id", "launched_at").join(asked, "run_id").join(done, "run_id", "left")
    pairs = launched.select("operator", "done", "launched_at", F.explode_outer("tables").alias("table_name"))
    return pairs.groupBy("operator", "table_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("done").alias("finished"),
        F.min("launched_at").alias("first_at"), F.max("launched_at").alias("last_at"),
    )


def requested_exports(requests: DataFrame, launches: DataFrame) -> DataFrame:
    """What each run that launched without an error asks for.

    Columns: run_id, request_text, tables (distinct names) and since. Both are null for a text in
    any other form, which exports nothing. Only plain names and a valid date are accepted, so no
    text can reach a database as part of a statement.
    """
    launched = launches.where(~F.col("launch_error"))
    return _asked(requests.join(launched, "run_id", "left_semi")).select("run_id", "request_text", "tables", "since")


def export_list(requested: DataFrame) -> DataFrame:
    """Each run's exports: (run_id, table_name, since)."""
    return requested.select("run_id", F.explode("tables").alias("table_name"), "since")


def refused_requests(requested: DataFrame) -> DataFrame:
    """Runs whose request text states no valid export."""
    return requested.where(F.col("tables").isNull()).select("run_id", "request_text")


def exported_rows(exports: DataFrame, source_rows: DataFrame) -> DataFrame:
    """The source rows of every export, each export once, with the number of runs that share it.

    Exports are first matched with the days that each table has. The rows then join on table and
    day, so a table that holds most of the rows is spread over its days.
    """
    shared = exports.groupBy("table_name", "since").agg(F.count_distinct("run_id").alias("runs"))
    days = source_rows.select("table_name", "dt").distinct()
    wanted = days.join(shared, "table_name").where(F.col("dt") >= F.col("since"))
    return source_rows.join(wanted, ["table_name", "dt"]).select(
        "table_name", "since", "runs", "row_id", "dt", "item_code", "amount", "remark"
    )
