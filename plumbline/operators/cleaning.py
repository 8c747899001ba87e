"""Row validation and cleaning. None of these operators shuffles rows, and the filters also support streaming."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_of, all_finite, floating_columns, quoted

# Maps each rule name to the SQL condition that a valid row must satisfy, in evaluation order.
Rules = dict[str, str]


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. A rule that evaluates to null counts as failed."""
    return df.filter(all_of(rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that each row fails, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(F.expr(f"({condition}) IS NOT TRUE"), name)
            for name, condition in rules.items()
        )
    )


def rule_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows that reach it (``n_in``), fail it (``n_dropped``) and pass it (``n_out``)."""
    totals = df.select(first_failed_rule(rules).alias("broken")).agg(
        F.count("*").alias("n"),
        F.array(*(F.count_if(F.col("broken") == name) for name in rules)).alias(
            "drops"
        ),
    )
    return (
        totals.selectExpr("*", "posexplode(drops) AS (earlier, n_dropped)")
        .select(
            F.expr("earlier + 1 AS rule_no"),
            F.get(F.lit(list(rules)), "earlier").alias("rule_name"),
            F.expr(
                "aggregate(slice(drops, 1, earlier), n, (kept, dropped) -> kept - dropped) AS n_in"
            ),
            "n_dropped",
        )
        .withColumn("n_out", F.expr("n_in - n_dropped"))
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {
            name: F.expr(f"if({all_finite(name)}, {quoted(name)}, NULL)")
            for name in floating_columns(df)
        }
    )


def zero_where(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Set each named column to 0 where its condition holds. Unlike ``greatest``, this preserves nulls."""
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, 0, {quoted(name)})")
            for name, condition in conditions.items()
        }
    )


def negative_value_conditions(columns: Iterable[str]) -> dict[str, str]:
    """Build `zero_where` conditions that match negative values."""
    return {name: f"{quoted(name)} < 0" for name in columns}
