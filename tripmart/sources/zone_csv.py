"""Strict CSV parser for the zone lookup that rejects malformed lines instead of repairing them.

Spark's CSV reader silently repairs stray and unclosed quotes. This parser validates each line
against the RFC 4180 grammar before extracting its fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import SourceError
from tripmart.operators.keys import with_dense_key
from tripmart.sources.schemas import ZONE_COLUMNS

# A quoted or unquoted field. Possessive quantifiers keep matching linear on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
ZONE_RECORD_PATTERN = (
    r"\A" + ",".join(f"({FIELD_PATTERN})" for _ in ZONE_COLUMNS) + r"\z"
)
LEADING_ID_PATTERN = r'\A("?)[0-9]{1,18}\1,'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file into ``line_no`` and ``line_text`` columns."""
    text = spark.read.text(path)
    if len(text.inputFiles()) > 1:
        raise SourceError(f"expected one text file at {path}")
    lines = text.select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    return with_dense_key(lines, "line_no", "split", "position").select(
        "line_no", "line_text"
    )


def parse_zone_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines after the header into typed zone records and rejected lines with a reason.

    Empty lines are skipped. Empty fields become null; all other text is preserved verbatim.
    """
    line = F.col("line_text")
    reason = (
        F.when(~line.rlike(RECORD_PATTERN), "bad_quotes")
        .when(~line.rlike(ZONE_RECORD_PATTERN), "wrong_field_count")
        .when(~line.rlike(LEADING_ID_PATTERN), "bad_id")
    )
    header_line_no = lines.agg(F.min("line_no")).scalar()
    validated = lines.filter(
        (F.col("line_no") > header_line_no) & (line != "")
    ).withColumn("reason", reason)
    zones = validated.filter(F.isnull("reason")).select(
        *(
            _unquote_field(F.regexp_extract(line, ZONE_RECORD_PATTERN, group_idx))
            .cast(dtype)
            .alias(name)
            for group_idx, (name, dtype) in enumerate(ZONE_COLUMNS.values(), start=1)
        )
    )
    return zones, validated.filter(F.isnotnull("reason"))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.nullif(unquoted, F.lit(""))
