"""Corpus table reader and column expressions shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id", "digest"]


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Return a non-null composite key made of the document id and a hash of its text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(text_of()).alias("digest"),
    ]


def columns_except(
    rows: DataFrame, exclude: Iterable[str], inside: str = ""
) -> list[Column]:
    """Return the columns of ``rows`` not in ``exclude``, optionally from the struct ``inside``."""
    excluded_names = {name.lower() for name in exclude}
    quoted_names = [
        f"`{name.replace('`', '``')}`"
        for name in rows.columns
        if name.lower() not in excluded_names
    ]
    return [F.col(f"{inside}.{name}" if inside else name) for name in quoted_names]


def pack_rows(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name clashes with ``working_cols``."""
    return docs.select(F.struct("*").alias("row"), *working_cols)


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_rows`` and append ``result_cols``."""
    passthrough_cols = columns_except(rows.select("row.*"), result_cols, inside="row")
    result_struct = F.struct(
        *[value.alias(name) for name, value in result_cols.items()]
    )
    return rows.select("row", result_struct.alias("results")).select(
        *passthrough_cols, "results.*"
    )
