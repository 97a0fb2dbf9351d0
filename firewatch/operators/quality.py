"""Validation rules: split rows into valid and quarantined, drop rows that
break an expectation, and count failures per rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewatch.functions.columns import MAX_SOURCE_PORT, parse_partition_date, port_in_range


# Names of the two validation rules, in reporting order.
RULE_NAMES = ["valid_partition_date", "valid_source_port"]


def default_rules(max_port: int = MAX_SOURCE_PORT) -> list[tuple[str, Column]]:
    """The two named rules, in reporting order. A NULL result fails."""
    return [
        ("valid_partition_date", parse_partition_date("partition_date").isNotNull()),
        ("valid_source_port", port_in_range("source_port", max_port)),
    ]


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Add ``parsed_date``: ``partition_date`` read as ``MMddyyyy`` or NULL."""
    return df.withColumn("parsed_date", parse_partition_date("partition_date"))


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row fails, in rule order (empty when none)."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules])
    )


def flag_rules(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``failed_rules`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules or default_rules()))


def split_valid(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``failed_rules``). Every input row
    lands in exactly one of the two."""
    flagged = flag_rules(df, rules)
    valid = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    bad = flagged.filter(F.size("failed_rules") > 0)
    return valid, bad


def expect_or_drop(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Keep only rows that pass every rule (NULL fails)."""
    rules = rules or default_rules()
    keep = F.lit(True)
    for _, rule in rules:
        keep = keep & F.coalesce(rule, F.lit(False))
    return df.filter(keep)


def failure_counts(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per rule: ``rule`` and ``failed_rows`` (0 when none fail). One
    pass computes every count."""
    rules = rules or default_rules()
    agg = df.agg(
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"r{i}") for i, (_, rule) in enumerate(rules)]
    )
    pairs = [F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failed_rows")) for i, (name, _) in enumerate(rules)]
    return agg.select(F.inline(F.array(*pairs)))


def failure_metrics(rules: list[tuple[str, Column]] | None = None) -> list[Column]:
    """Per-rule failure counts as named aggregate columns, for ``observe``."""
    rules = rules or default_rules()
    return [F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules]
