"""CSV exports read by header name with declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letrado import config

# Numbers such as '1.0' are read through a wide decimal so an integer column
# accepts them without going through double.
_WIDE_DECIMAL = "decimal(38,10)"


_WHOLE_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)

# Why a value was rejected.
NOT_A_NUMBER, NOT_WHOLE = "not_a_number", "not_whole"


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, _WHOLE_TYPES):
        wide = text.try_cast(_WIDE_DECIMAL)
        return F.when(wide == F.floor(wide), wide.try_cast(dtype))
    return text.try_cast(dtype)


def _reason(text: Column, dtype: T.DataType) -> Column:
    # Null where the text can be read as the type, or is missing.
    fraction = F.lit(isinstance(dtype, _WHOLE_TYPES)) & text.try_cast(_WIDE_DECIMAL).isNotNull()
    return F.when(text.isNotNull() & _typed(text, dtype).isNull(), F.when(fraction, NOT_WHOLE).otherwise(NOT_A_NUMBER))


def _texts(spark: SparkSession, path: str, schema: T.StructType, null_tokens: Sequence[str]) -> DataFrame:
    """All fields as text, missing-value tokens as null, the declared columns first."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    declared = [F.when(~F.col(f"`{n}`").isin(list(null_tokens)), F.col(f"`{n}`")).alias(n) for n in schema.fieldNames()]
    return raw.select(*declared, *[F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()])


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = config.CSV_NULL_TOKENS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file with a header, binding columns by name, never position.

    Every field is read as text first: the missing-value tokens become null,
    integers written as ``'1.0'`` are accepted, and text (accents, spaces) is
    kept exactly.  Doubled quotes inside quoted fields are unescaped.  Columns
    of ``schema`` that the header lacks are an error; extra columns are kept
    as text after the declared ones.  Numbers that cannot be read become null
    (:func:`rejected_values` reports them).  With ``columns``, only those are
    returned, and the CSV parser skips the others.
    """
    texts = _texts(spark, path, schema, null_tokens)
    extras = [F.col(f"`{c}`") for c in texts.columns if c not in schema.fieldNames()]
    out = texts.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields], *extras)
    return out.select(*columns) if columns else out


def rejected_values(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    null_tokens: Sequence[str] = config.CSV_NULL_TOKENS,
) -> DataFrame:
    """Values that :func:`read_csv_by_header` turns into null because they cannot be read as their type.

    One row per value: the ``keys`` of its line, ``coluna``, the text as it stands (``valor``)
    and why (``motivo``): ``not_whole`` for a fraction in an integer column, else
    ``not_a_number``.  Missing-value tokens are not rejected.
    """
    texts = _texts(spark, path, schema, null_tokens)
    numbers = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    found = F.array(*[
        F.struct(F.lit(f.name).alias("coluna"), F.col(f.name).alias("valor"), _reason(F.col(f.name), f.dataType).alias("motivo")) for f in numbers
    ])
    held = [_typed(F.col(k), schema[k].dataType).alias(k) for k in keys]
    return texts.select(*held, F.inline(F.filter(found, lambda value: value.motivo.isNotNull())))
