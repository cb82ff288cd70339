"""Shared helpers for reading, identifying and filtering documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.llm.batches import Batches, rows_to_batches
from assayer.operators.lookup import materialize_with_join_hint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_FIELD = "doc struct<id: bigint, hash: bigint>"

_NUM_SALTS = 64


def text_or_empty(name: str = "text") -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def document_key(docs: DataFrame) -> Column:
    """Build a document key from the id and text hash. Null ids compare equal and sort first."""
    doc_id = docs["doc_id"].cast("bigint")
    return struct(doc_id.alias("id"), xxhash64(docs["text"]).alias("hash"))


def texts_with_row_ids(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``row``, ``doc_id`` and ``text``, where ``row`` is unique even for duplicate rows.

    Row ids are not stable across evaluations. Materialize any derived DataFrame before joining on
    them.
    """
    row_id = monotonically_increasing_id().alias("row")
    return docs.select(
        row_id, col("doc_id").cast("bigint"), text_or_empty(), *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded``, preserving all columns."""
    keys = materialize_with_join_hint(excluded.select("doc").distinct())
    return docs.join(keys, document_key(docs) == keys["doc"], "left_anti")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to avoid skew.

    Rows are salted by a hash of ``salt_columns``. A bitmask tracks the salts present in each group,
    and aggregates are replicated only for those salts, so replicas never outnumber the group's
    rows. Adaptive query execution can split a salted partition further. Groups that fail ``having``
    or have a null key are dropped. ``df`` is scanned twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), lit(_NUM_SALTS)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if having is not None:
        groups = groups.where(having)
    salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(salts, lambda salt: getbit("_salts", salt) == 1)
    replicated = groups.withColumn("_salt", explode(used_salts)).drop("_salts")
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "_salt"]).drop("_salt")


def map_to_rows(
    frame: DataFrame, function: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return frame.mapInArrow(
        lambda batches: rows_to_batches(function(batches), arrow_schema), schema
    )
