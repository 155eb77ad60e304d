"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripmart.functions import ColumnOrName, as_column
from tripmart.session import create_local_df, overridden
from tripmart.storage.scratch import materialize

MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["doc", "checksum"]
# monotonically_increasing_id() stores a row's offset within its partition in these low bits.
_ROW_OFFSET_BITS = 33


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Write a scratch table and clean up the upstream shuffle files, which are no longer needed."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(rows.sparkSession, cleanup_conf):
        return materialize(rows, **{"compression": "zstd", **options})


def nondeterministic_arrow_udf(
    function: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that Spark will not inline into a filter and evaluate twice."""
    return F.arrow_udf(function, return_type).asNondeterministic()


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so that Spark cannot inline it downstream."""
    return F.explode(F.array(expr))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with ``temp_columns``."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row(rows: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Restore the input columns and append ``result_columns``, replacing any of the same name."""
    result_names = {name.lower() for name in result_columns}
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def unpack_row_with_struct(rows: DataFrame, result_struct: Column) -> DataFrame:
    """Apply ``unpack_row`` with the fields of ``result_struct`` as the result columns."""
    flattened_df = rows.select("row", result_struct.alias("findings")).select(
        "row", "findings.*"
    )
    return unpack_row(flattened_df, flattened_df.columns[1:])


def pack_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Apply ``pack_row``, adding ``text`` and the non-null ``DOCUMENT_KEY`` that ranks documents.

    The checksum distinguishes different texts that share an id. Rows with the same id and text are
    treated as the same document.
    """
    text = F.col(text_column).cast("string")
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID))
    return pack_row(docs, doc=doc_id, checksum=F.hash(text), text=text)


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace; null for null input."""
    return F.array_remove(F.split(text, r"\s+"), "")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient of two non-negative numbers."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def add_row_numbers(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``number`` in the given order; also return the row count.

    Rows are range-partitioned, sorted and materialised. Each number is the row count of earlier
    partitions plus the row's offset within its own. Tied rows may span partitions, which avoids
    skew from hot keys. Only one count per shuffle partition is collected and broadcast.
    """
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    partitioned_df = store(
        rows.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(*rows.columns, F.monotonically_increasing_id().alias("place"))
    ).withColumn("range", F.shiftright("place", _ROW_OFFSET_BITS))

    partition_sizes = dict(sorted(partitioned_df.groupBy("range").count().collect()))
    *offsets, row_count = accumulate(partition_sizes.values(), initial=0)
    offsets_df = create_local_df(
        rows.sparkSession, zip(partition_sizes, offsets), "range long, range_start long"
    )
    row_number = F.col("range_start") + F.col("place") % (1 << _ROW_OFFSET_BITS)
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "range")
    return joined_df.select(*rows.columns, row_number.alias("number")), row_count
