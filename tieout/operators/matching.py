"""Match items recorded under a different date, product code or order id, or with a null date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import AMOUNT_SUM_TYPE, total
from tieout.functions.text import ascii_lower
from tieout.operators.breaks import compute_item_balances, count_row_copies
from tieout.operators.entries import (
    SIDES,
    SOURCE,
    TARGET,
    has_rows,
    on_side,
    aggregate_sides,
    with_zero_measures,
)
from tieout.operators.joins import (
    aggregate_per_key,
    repartition_by_keys,
    apply_bloom_filter,
    estimate_partition_count,
)
from tieout.operators.running import with_running_totals
from tieout.sales import DATE_COLUMN, ITEM_KEYS, KEYS, MEASURES, has_keys
from tieout.sources.scratch import materialize

# After the exact pass, each further pass of one-to-one matching ignores one of these columns.
KEY_RELAXATION_ORDER = (DATE_COLUMN, "product_id", "order_id")


def find_one_sided_items(entries_df: DataFrame) -> DataFrame:
    """Return the items with non-null keys that appear on only one ``side``, with that side's rounded sums."""
    in_source = has_rows(SOURCE)
    one_sided_df = compute_item_balances(entries_df.filter(has_keys())).filter(
        in_source != has_rows(TARGET)
    )
    sums = (
        (F.col(f"source_{name}") + F.col(f"target_{name}")).alias(name)
        for name in MEASURES
    )
    return one_sided_df.select(
        F.when(in_source, SOURCE).otherwise(TARGET).alias("side"), *ITEM_KEYS, *sums
    )


def find_date_shifted_items(entries_df: DataFrame, max_days: int = 7) -> DataFrame:
    """Match source-only items to the nearest equal target-only item within ``max_days``, preferring the later on a tie.

    Each order and product has at most one such item per day, so the number of days bounds the window size.
    """
    match_keys = [*KEYS, *MEASURES]
    one_sided_df = materialize(find_one_sided_items(entries_df))
    window = Window.partitionBy(*match_keys).orderBy(F.unix_date(DATE_COLUMN))
    target_date = F.when(on_side(TARGET), F.col(DATE_COLUMN))
    candidate_columns = {
        "ahead": F.datediff(
            F.min(target_date).over(window.rangeBetween(1, max_days)), DATE_COLUMN
        ),
        "behind": F.datediff(
            F.max(target_date).over(window.rangeBetween(-max_days, -1)), DATE_COLUMN
        ),
        "candidates": F.count(target_date).over(
            window.rangeBetween(-max_days, max_days)
        ),
    }
    return (
        repartition_by_keys(
            one_sided_df, match_keys, estimate_partition_count(one_sided_df)
        )
        .withColumns(candidate_columns)
        .filter(on_side(SOURCE) & (F.col("candidates") > 0))
        .withColumn(
            "shift_days", F.expr("if(ahead IS NULL OR -behind < ahead, behind, ahead)")
        )
        .select(
            *ITEM_KEYS,
            F.date_add(DATE_COLUMN, "shift_days").alias("settlement_date"),
            "shift_days",
            "candidates",
            *MEASURES,
        )
    )


def find_product_miscodings(entries_df: DataFrame) -> DataFrame:
    """Infer source-to-target product code mappings from unambiguous pairs of one-sided items that differ only in product."""

    def normalize_code(column: str) -> Column:
        return ascii_lower(F.ltrim(F.trim(column), F.lit("0")))

    candidates_df = aggregate_per_key(
        materialize(find_one_sided_items(entries_df)),
        [DATE_COLUMN, "order_id", *MEASURES],
        F.count("*").alias("items"),
        *(
            F.max(F.when(on_side(side), F.col("product_id"))).alias(f"{side}_product")
            for side in SIDES
        ),
    )
    miscoded_df = candidates_df.filter(
        "items = 2 AND source_product IS NOT NULL AND target_product IS NOT NULL"
    )
    code_columns = ["source_product", "target_product"]
    return aggregate_per_key(
        materialize(miscoded_df.select(*code_columns, DATE_COLUMN, "revenue")),
        code_columns,
        (normalize_code("source_product") == normalize_code("target_product")).alias(
            "cosmetic"
        ),
        F.count("*").alias("item_count"),
        F.sum("revenue").alias("revenue"),
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
    )


def find_mistyped_orders(entries_df: DataFrame) -> DataFrame:
    """Return all pairs of otherwise equal one-sided items whose order ids differ by one digit or adjacent transposition.

    Items are joined on typo patterns of their id rather than on amounts alone. A pattern matches at most eleven ids,
    so the cost stays linear even if a million orders share the same day, product and amounts.
    """
    match_keys = [DATE_COLUMN, "product_id", *MEASURES]
    one_sided_df = materialize(find_one_sided_items(entries_df))
    on_both_sides = F.bool_or(on_side(SOURCE)) & F.bool_or(on_side(TARGET))
    candidate_keys_df = aggregate_per_key(
        one_sided_df, match_keys, on_both_sides.alias("both")
    ).filter("both")
    patterns_df = _with_typo_patterns(
        materialize(apply_bloom_filter(one_sided_df, candidate_keys_df, match_keys))
    )
    join_keys = ["pattern", "error_kind", *match_keys]
    num_partitions = estimate_partition_count(patterns_df)
    source_df, target_df = (
        patterns_df.filter(on_side(side))
        .drop("side")
        .withColumnRenamed("order_id", f"{side}_order_id")
        for side in SIDES
    )
    # Force a sort-merge join: the planner ignores the rows added by exploding patterns and might choose a broadcast.
    pairs_df = (
        repartition_by_keys(source_df, join_keys, num_partitions)
        .hint("merge")
        .join(repartition_by_keys(target_df, join_keys, num_partitions), join_keys)
    )
    # Eleven ids form at most thirty pairs, so the partition count for the patterns also suits the pairs.
    for side in SIDES:
        item_keys = [DATE_COLUMN, "product_id", f"{side}_order_id"]
        pairs_df = repartition_by_keys(pairs_df, item_keys, num_partitions).withColumn(
            f"{side}_pairs", F.count("*").over(Window.partitionBy(*item_keys))
        )
    return pairs_df.select(
        DATE_COLUMN,
        "product_id",
        "source_order_id",
        "target_order_id",
        "error_kind",
        (F.greatest("source_pairs", "target_pairs") == 1).alias("unambiguous"),
        *MEASURES,
    )


def _with_typo_patterns(items_df: DataFrame) -> DataFrame:
    """Explode ids into patterns (1?3, or 1[23] for a swap) that distinct ids share exactly when they are one typo apart."""
    id_string = F.col("order_id").cast("string")
    position = F.col("at")
    adjacent_digits = F.substring(id_string, position, 1), F.substring(
        id_string, position + 1, 1
    )
    sorted_pair = F.concat(
        F.lit("["), F.least(*adjacent_digits), F.greatest(*adjacent_digits), F.lit("]")
    )
    patterns = {
        "digit": F.overlay(id_string, F.lit("?"), position, 1),
        "swap": F.overlay(id_string, sorted_pair, position, 2),
    }
    return (
        items_df.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(id_string))))
        # Most ids share a prefix, so reversed patterns sort faster.
        .withColumns(
            {kind: F.reverse(pattern) for kind, pattern in patterns.items()}
        ).unpivot(items_df.columns, list(patterns), "error_kind", "pattern")
    )


def match_in_passes(entries_df: DataFrame) -> DataFrame:
    """Match rows one-to-one, first exactly and then ignoring the day, the product or the order in turn.

    Returns the row count and revenue per side, day and ``match_pass``, where 0 means unmatched. Pairs are never
    built: identical rows are counted and each pass reduces the counts. A pass's matches are the difference between
    the unmatched counts before and after it.
    """
    unmatched_df = count_row_copies(entries_df).selectExpr(
        *ITEM_KEYS,
        *MEASURES,
        "greatest(source_count - target_count, 0) AS source",
        "greatest(target_count - source_count, 0) AS target",
    )
    unmatched_by_pass = [materialize(unmatched_df.filter("source + target > 0"))]
    for ignored_key in KEY_RELAXATION_ORDER:
        unmatched_by_pass.append(
            materialize(_get_unmatched_copies(unmatched_by_pass[-1], ignored_key))
        )

    all_rows_df = with_zero_measures(entries_df).withColumns(
        {side: on_side(side).cast("bigint") for side in SIDES}
    )
    delta_dfs = [_build_pass_deltas(all_rows_df, into=1, sign=1)]
    for pass_number, remaining_df in enumerate(unmatched_by_pass, start=1):
        next_pass = pass_number + 1 if pass_number < len(unmatched_by_pass) else 0
        delta_dfs += [
            _build_pass_deltas(remaining_df, into=pass_number, sign=-1),
            _build_pass_deltas(remaining_df, into=next_pass, sign=1),
        ]
    return (
        reduce(DataFrame.unionByName, delta_dfs)
        .groupBy("side", DATE_COLUMN, "match_pass")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(copies * revenue)").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        )
        .filter("row_count > 0")
    )


def _get_unmatched_copies(unmatched_df: DataFrame, ignored_key: str) -> DataFrame:
    """Return the row counts in excess of the other side's total in each group, matching in ``ignored_key`` order."""
    group_keys = [column for column in (*ITEM_KEYS, *MEASURES) if column != ignored_key]
    remaining_counts = {
        side: F.expr(f"greatest(least({side}, running_{side} - total_{other_side}), 0)")
        for side, other_side in (SIDES, SIDES[::-1])
    }
    running_totals_df = with_running_totals(
        unmatched_df, group_keys, [ignored_key], SIDES
    )
    return (
        running_totals_df.withColumns(remaining_counts)
        .select(*unmatched_df.columns)
        .filter("source + target > 0")
    )


def _build_pass_deltas(unmatched_df: DataFrame, into: int, sign: int) -> DataFrame:
    side_expr = "if(source > 0, 'source', 'target') AS side"
    copies_expr = f"{sign} * (source + target) AS copies"
    return unmatched_df.selectExpr(
        side_expr, DATE_COLUMN, f"{into} AS match_pass", copies_expr, "revenue"
    )


def recover_undated(entries_df: DataFrame) -> DataFrame:
    """Aggregate undated target rows by order and product, proposing a date if the target lacks the item on exactly one day."""
    is_undated = F.isnull(DATE_COLUMN)
    candidate_date = F.when(has_keys(), F.col(DATE_COLUMN))
    return (
        aggregate_sides(
            apply_bloom_filter(entries_df, entries_df.filter(is_undated), KEYS),
            ITEM_KEYS,
        )
        .filter(is_undated | ~has_rows(TARGET))
        .groupBy(*KEYS)
        .agg(
            F.sum("target_rows").alias("row_count"),
            *(total(f"target_{name}").alias(name) for name in MEASURES),
            F.count(candidate_date).alias("candidate_days"),
            F.when(F.count(candidate_date) == 1, F.max(candidate_date)).alias(
                "proposed_date"
            ),
        )
        .filter("row_count > 0")
    )
