"""Equi-joins for lookups, with null keys and hot keys spread over tasks.

Reports match null keys to each other (a hardware item with no serial takes
the first contract with no serial).  Spark's ``<=>`` join hashes every null
key of a tenant to one reducer, and a plain left join does the same with its
unmatched null rows.  ``lookup_join`` instead joins on, per key, an is-null
flag and a null-filled value, plus a salt: left rows with a null key take a
deterministic salt from their own columns, and right rows with a null key
are replicated once per salt.  The null group of a large tenant is thus
split over ``salt_buckets`` tasks, and non-null keys keep their natural
spread.  ``customer_join`` does the same for lookups keyed by a coarse key
alone (one row per tenant), salting every left row.

``catalog_join`` broadcasts a side only after counting it: a catalog that stays within its bound is broadcast, a larger
one takes a salted shuffle join (sort-merge, with adaptive skew splitting).
Join keys of different types are refused up front, since a text-to-number
join fails at run time under ANSI casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SALT_BUCKETS = 32
_SALT = "__salt"


def _filler(dtype: T.DataType) -> str:
    """SQL for a non-null stand-in of ``dtype`` (the is-null flag tells it from a value)."""
    if isinstance(dtype, T.StringType):
        return "''"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return f"CAST(0 AS {dtype.simpleString()})"
    if isinstance(dtype, T.BooleanType):
        return "false"
    raise TypeError(f"unsupported join key type {dtype.simpleString()}")


def _key_exprs(fields: dict[str, T.DataType], keys: Sequence[str], tag: str,
               prefix: str = "") -> tuple[list[str], list[str], str]:
    """SQL for the is-null and null-filled key columns, their names, and the any-null test.

    Expressions are built as SQL text so a join costs a handful of calls into
    the JVM, not one per expression node.
    """
    names: list[str] = []
    exprs: list[str] = []
    tests: list[str] = []
    for i, k in enumerate(keys):
        if k not in fields:
            raise ValueError(f"join key {k!r} missing from {tag} side")
        n_col, v_col = f"__n{i}", f"__v{i}"
        exprs += [f"`{k}` IS NULL AS `{prefix}{n_col}`",
                  f"coalesce(`{k}`, {_filler(fields[k])}) AS `{prefix}{v_col}`"]
        names += [n_col, v_col]
        tests.append(f"`{k}` IS NULL")
    return exprs, names, "(" + " OR ".join(tests) + ")"


def _fields(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _check(lf: dict, rf: dict, keys: Sequence[str]) -> None:
    for k in keys:
        if k in lf and k in rf and lf[k] != rf[k]:
            raise TypeError(
                f"join key {k!r} is {lf[k].simpleString()} on the left and "
                f"{rf[k].simpleString()} on the right")
    clash = (set(lf) & set(rf)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides of the lookup: {sorted(clash)}")


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                null_safe: bool = True, salt_by: Sequence[str] | None = None,
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``right`` onto ``left`` on equal ``keys``.

    ``null_safe`` makes a null key equal to a null key (in every key
    position at once); otherwise null keys match nothing.  ``salt_by``
    names left columns hashed to spread left rows with a null key; it
    defaults to ``seq`` when the left side has it.  The right side may hold
    several rows per key (the join then fans out).  The result has the left
    columns, then the right columns other than ``keys``.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    lf, rf = _fields(left), _fields(right)
    _check(lf, rf, keys)
    if salt_by is None:
        salt_by = ["seq"] if "seq" in lf else list(keys)

    l_exprs, names, l_null = _key_exprs(lf, keys, "left")
    salt_cols = ", ".join(f"`{c}`" for c in salt_by)
    l_salt = (f"CAST(CASE WHEN {l_null} THEN pmod(xxhash64({salt_cols}), {salt_buckets}) "
              f"ELSE 0 END AS INT) AS `{_SALT}`")
    l2 = left.selectExpr("*", *l_exprs, l_salt)

    r_exprs, _, r_null = _key_exprs(rf, keys, "right", prefix="__r")
    right_cols = [c for c in rf if c not in keys]
    kept = [f"`{c}`" for c in right_cols]
    if null_safe:
        r_salt = (f"explode(CASE WHEN {r_null} THEN sequence(0, {salt_buckets - 1}) "
                  f"ELSE array(0) END) AS `__r{_SALT}`")
        r2 = right.selectExpr(*kept, *r_exprs, r_salt)
    else:
        r2 = right.where(f"NOT {r_null}").selectExpr(*kept, *r_exprs, f"0 AS `__r{_SALT}`")

    cond = F.expr(" AND ".join(f"`{c}` = `__r{c}`" for c in names + [_SALT]))
    return l2.join(r2, cond, how).select(*lf, *right_cols)


def customer_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("customerId",),
                  how: str = "left", salt_by: Sequence[str] = ("seq",),
                  salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join a per-tenant lookup (unique on coarse, non-null ``keys``) onto a large table.

    Every left row is salted, so a tenant holding a large share of the rows
    is split over ``salt_buckets`` tasks; the lookup is replicated per salt.
    """
    _check(_fields(left), _fields(right), keys)
    l2 = left.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets)).cast("int"))
    r2 = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    joined = l2.join(r2, [*keys, _SALT], how)
    return joined.drop(_SALT)


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input; the bound is checked on the data, not assumed from documentation.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def catalog_join(left: DataFrame, catalog: DataFrame, keys: Sequence[str],
                 max_rows: int, how: str = "left") -> DataFrame:
    """Join a shared catalog onto a large table; null keys match nothing.

    Within ``max_rows`` (counted) the catalog is broadcast and the large side
    is never shuffled; beyond it the join is a salted shuffle join.
    """
    if within_rows(catalog, max_rows):
        return left.join(F.broadcast(catalog), list(keys), how)
    return lookup_join(left, catalog, keys, how=how, null_safe=False)
