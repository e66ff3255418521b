"""Change-detection digests over the tracked attributes of a row.

A digest is the MD5 of a text in which every field is preceded by ``|``.
The text is encoded as UTF-16LE before hashing, so that the digest equals
the one a database computes over Unicode text, and it is written as 32
lowercase hexadecimal digits.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf16_md5(text: Column) -> Column:
    """MD5 of the UTF-16LE bytes of ``text`` as 32 lowercase hex digits."""
    return F.md5(F.encode(text, "UTF-16LE"))


def money_text(amount: Column) -> Column:
    """Amount written with exactly two decimals (``900.00``, ``-5.10``)."""
    return amount.cast("decimal(38,2)").cast("string")


def flag_text(flag: Column) -> Column:
    """Boolean written as ``1`` or ``0`` (a plain cast would give ``true``)."""
    return flag.cast("int").cast("string")


def field_digest(fields: Iterable[Column], null_token: str = "") -> Column:
    """Digest of ``'|' f1 '|' f2 ...`` where a NULL field is written as ``null_token``.

    Fields must already be text; use :func:`money_text` and :func:`flag_text`
    for decimals and booleans and ``cast("string")`` for integers.  With the
    default empty token the digest cannot tell NULL from the empty string.
    """
    parts: list[Column] = []
    for field in fields:
        parts.append(F.lit("|"))
        parts.append(F.coalesce(field, F.lit(null_token)))
    return utf16_md5(F.concat(*parts))


def as_text(df: DataFrame, col: str) -> Column:
    """Column ``col`` of ``df`` as digest text: booleans as 1/0, decimals with their scale, others cast."""
    kind = df.schema[col].dataType
    if isinstance(kind, T.BooleanType):
        return flag_text(F.col(col))
    if isinstance(kind, T.StringType):
        return F.col(col)
    return F.col(col).cast("string")


def with_row_hash(df: DataFrame, cols: Iterable[str], null_token: str = "", name: str = "hash_diff") -> DataFrame:
    """``df`` with a digest of the listed columns, in order, added as ``name``.

    Each column is written as text (see :func:`as_text`), a NULL as
    ``null_token``.  The natural key is normally left out of ``cols``.
    """
    return df.withColumn(name, field_digest([as_text(df, c) for c in cols], null_token))
