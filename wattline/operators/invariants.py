"""Post-repair data quality checks. A failure indicates bad source data or a bug in the repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from wattline.functions.times import minute_label
from wattline.operators.repair import is_unresolved, needs_imputation
from wattline.schemas import DAY_AHEAD, REAL_TIME
from wattline.settings import RepairSettings
from wattline.sources.folders import materialize

N_EXAMPLES = 5
_TOLERANT_RULE = "unresolved_share"


def _rules() -> dict[str, tuple[Column, Column]]:
    """Map each rule to its scope and violation predicates over `impute_placeholders` output."""
    is_unhandled = ~col("mda_imputed") & col("pml").isNotNull()
    return {
        "no_realtime_placeholders": (col("process") == REAL_TIME, col("placeholder")),
        "placeholders_handled": (needs_imputation(), is_unhandled),
        _TOLERANT_RULE: (col("process") == DAY_AHEAD, is_unresolved()),
    }


def _count_violations_by_node(imputed_df: DataFrame) -> DataFrame:
    def count_violations(rule: str, in_scope: Column, is_violation: Column) -> Column:
        violation_times = sort_array(
            collect_list(when(in_scope & is_violation, col("ts")))
        )
        return struct(
            lit(rule).alias("rule"),
            count_if(in_scope).alias("n_checked"),
            count_if(in_scope & is_violation).alias("n_offending"),
            F.slice(violation_times, 1, N_EXAMPLES).alias("first_offences"),
        )

    counts = array(
        *(count_violations(rule, *conditions) for rule, conditions in _rules().items())
    )
    node_counts_df = imputed_df.groupBy("node_id").agg(counts.alias("tallies"))
    return node_counts_df.select("node_id", inline("tallies"))


def _check_result_columns(
    rule: Column, n_checked: Column, n_violations: Column, settings: RepairSettings
) -> list[Column]:
    max_percent = when(
        rule == _TOLERANT_RULE, settings.max_unresolved_percent
    ).otherwise(0)
    return [
        n_checked.alias("n_checked"),
        n_violations.alias("n_offending"),
        (100 * n_violations <= max_percent * n_checked).alias("passed"),
    ]


def _example_label(ts: Column) -> Column:
    return concat("node_id", lit(" "), minute_label(ts))


def verdicts(settings: RepairSettings) -> Column:
    """Aggregate `impute_placeholders` output into per-`rule` counts and one violation `example`."""

    def check_rule(rule: str, in_scope: Column, is_violation: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            *_check_result_columns(
                lit(rule),
                count_if(in_scope),
                count_if(in_scope & is_violation),
                settings,
            ),
            F.min(when(in_scope & is_violation, _example_label(col("ts")))).alias(
                "example"
            ),
        )

    return array(
        *(check_rule(rule, *conditions) for rule, conditions in _rules().items())
    )


def check_table_invariants(
    imputed_df: DataFrame, settings: RepairSettings, *keys: str
) -> DataFrame:
    """Return one result row per rule, for the whole table or for each group of `keys`."""
    results_df = imputed_df.groupBy(*keys).agg(verdicts(settings).alias("verdicts"))
    return results_df.select(*keys, inline("verdicts"))


def check_zone_invariants(
    imputed_df: DataFrame, zone_nodes_df: DataFrame, settings: RepairSettings
) -> DataFrame:
    """Return one result row per zone and rule, with the first violations as examples.

    Rows are pre-aggregated by node, so a node shared by multiple zones is scanned only once.
    """
    counts_df = zone_nodes_df.withColumn("rule", explode(lit(list(_rules())))).join(
        materialize(_count_violations_by_node(imputed_df), "node-invariants"),
        ["node_id", "rule"],
        "left",
    )
    keys = ["zone_id", "rule"]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("node_id", "ts"))
    example_list = collect_list(
        struct("place", _example_label(col("ts")).alias("text"))
    )
    examples_df = (
        counts_df.select(*keys, "node_id", explode("first_offences").alias("ts"))
        .withColumn("place", row_number)
        .filter(col("place") <= N_EXAMPLES)
        .groupBy(*keys)
        .agg(sort_array(example_list)["text"].alias("examples"))
    )
    totals = (coalesce(F.sum(name), lit(0)) for name in ("n_checked", "n_offending"))
    return (
        counts_df.groupBy(*keys)
        .agg(*_check_result_columns(col("rule"), *totals, settings))
        .join(examples_df, keys, "left")
        .withColumn("examples", coalesce("examples", array()))
    )
