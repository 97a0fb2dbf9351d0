"""Flatten the ``users`` array and update rows of the bronze table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewatch.schemas import USER_FIELDS


def flatten_users(df: DataFrame) -> DataFrame:
    """One row per element of ``users``, the element's five fields first and
    ``users`` dropped. Events whose ``users`` is NULL or empty yield nothing."""
    rest = [c for c in df.columns if c != "users"]
    exploded = df.select(F.explode("users").alias("_u"), *rest)
    return exploded.select(*[F.col("_u").getField(f).alias(f) for f in USER_FIELDS], *rest)


def _field_or_null(struct: Column, struct_fields: list[str], name: str) -> Column:
    return struct.getField(name) if name in struct_fields else F.lit(None).cast("string")


def flatten_users_outer(df: DataFrame) -> DataFrame:
    """One row per element of ``users``, or one row with NULL user columns when
    ``users`` is NULL or empty. ``users`` itself is kept and seven prefixed
    columns are appended; fields absent from the element type are NULL."""
    users_type = df.schema["users"].dataType
    fields = users_type.elementType.fieldNames() if hasattr(users_type, "elementType") else []
    u = F.col("_u")
    out = df.select("*", F.explode_outer("users").alias("_u"))
    mapping = [
        ("user_id", "user_id"),
        ("user_name", "name"),
        ("user_email", "email"),
        ("user_role", "role"),
        ("user_department", "department"),
        ("user_city", "city"),
        ("user_location", "location"),
    ]
    return out.select(
        *df.columns, *[_field_or_null(u, fields, src).alias(dst) for dst, src in mapping]
    )


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows with the given columns replaced where ``condition`` is true; all
    other values and rows unchanged (an ``UPDATE`` expressed as a projection)."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def blank_hour23_dates(bronze: DataFrame) -> DataFrame:
    """Set ``partition_date`` to a single space on every row of hour ``23``."""
    return update_where(bronze, F.col("partition_hour") == "23", {"partition_date": F.lit(" ")})
