"""Launcher log files: binary read, and decoding as UTF-8 or else wholly as GBK.

The charset is chosen per file, as the launcher host's line reader does: a
file that is all valid UTF-8 (an empty one included) is UTF-8; otherwise the
whole file is decoded as GBK by the JVM's GBK decoder, in which bytes A2 E3
are the euro sign. When GBK also fails the file is undecodable: it keeps its
row with a null charset and text instead of failing the job, and its run gets
no final ledger write.

Both tests run on the JVM inside the scan's stage. The GBK decoder replaces
bad bytes with U+FFFD under the session settings of ``configure_session``;
since no valid GBK sequence maps to U+FFFD, its presence marks a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobtrail.functions.paths import run_id_from_path
from jobtrail.schemas import LOG_FILES
from jobtrail.session import configure_session

REPLACEMENT_CHAR = "�"
UTF8 = "UTF-8"
FALLBACK = "GBK"


def decode_logs(
    log_files: DataFrame, fallback: str = FALLBACK, require_run_id: bool = True
) -> DataFrame:
    """Decode landed log files.

    Input: the log_files layout (path, modification_time, length, content).
    Output: path, run_id (from the path's ``run_id=`` segment), charset
    ('UTF-8', the fallback name, or null), log_text (null when undecodable,
    a leading byte-order mark kept), decode_ok, length, modification_time.
    Files whose path has no run id are dropped unless ``require_run_id`` is
    false.
    """
    configure_session(log_files.sparkSession)
    content = F.col("content")
    as_utf8 = content.cast("string")
    # The UTF-8 check and then the fallback decode are produced by generators
    # (inline of a one-element array): filters on their output cannot be
    # pushed below them, so a later filter on decode_ok does not re-run the
    # decoding inside itself. Each file is checked once and, if it is not
    # UTF-8, decoded once.
    checked = log_files.select(
        "*", F.inline(F.array(F.struct(F.is_valid_utf8(as_utf8).alias("_utf8_ok"))))
    )
    fallback_text = F.when(~F.col("_utf8_ok"), F.decode(content, fallback))
    decoded = checked.select(
        "*", F.inline(F.array(F.struct(fallback_text.alias("_fallback"))))
    )
    utf8_ok = F.col("_utf8_ok")
    fallback_ok = ~F.col("_fallback").contains(REPLACEMENT_CHAR)
    charset = F.when(utf8_ok, F.lit(UTF8)).when(fallback_ok, F.lit(fallback))
    text = F.when(utf8_ok, as_utf8).when(fallback_ok, F.col("_fallback"))
    out = decoded.select(
        "path",
        run_id_from_path(F.col("path")).alias("run_id"),
        charset.alias("charset"),
        text.alias("log_text"),
        "length",
        "modification_time",
    ).withColumn("decode_ok", F.col("charset").isNotNull())
    if require_run_id:
        out = out.where(F.col("run_id").isNotNull())
    return out.select(
        "path", "run_id", "charset", "log_text", "decode_ok", "length", "modification_time"
    )


BINARY_FILE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def _as_log_files(files: DataFrame) -> DataFrame:
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_log_directory(spark: SparkSession, folder: str, pattern: str = "*.log") -> DataFrame:
    """Read log files below ``folder`` into the log_files layout.

    Uses Spark's binaryFile source, which keeps each file's path, time and
    length. A file becomes one row, so one log must fit in a task's memory
    (the source caps a file at 2 GiB). The source skips zero-byte files; a
    run without a file is treated as having an empty log, so the ledger is
    the same, but charset counts and file lists need the landed table.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return _as_log_files(files)


def read_log_stream(
    spark: SparkSession, folder: str, pattern: str = "*.log", max_files: int = 1000
) -> DataFrame:
    """Log files landing below ``folder`` as a stream in the log_files layout."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
    )
    return _as_log_files(files)


def read_job_logs(
    spark: SparkSession, path: str, fallback: str = FALLBACK, files: bool = False
) -> DataFrame:
    """Read launcher logs at ``path`` and decode each as UTF-8, else wholly as ``fallback``.

    ``path`` is a Parquet table in the log_files layout, or with ``files`` a
    folder of plain log files (read with the binaryFile source, which skips
    zero-byte files).
    """
    if files:
        raw = read_log_directory(spark, path)
    else:
        raw = spark.read.schema(LOG_FILES).parquet(path)
    return decode_logs(raw, fallback)
