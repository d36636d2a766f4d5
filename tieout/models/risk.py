"""Learn which settled items are prone to load errors, so they can be flagged in a new extract before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.models.classifier import TermClassifier
from tieout.operators.breaks import compute_item_balances
from tieout.operators.entries import (
    SOURCE,
    entries,
    has_rows,
    has_variance,
    on_side,
    build_side_entries,
)
from tieout.operators.joins import broadcast_days
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS

# Item features as SQL expressions. All are categorical and derived from the extract alone.
FEATURES = {
    "family": r"regexp_extract(product_id, r'^(\p{L}+|0*)')",
    "long_code": "length(product_id) > 16",
    "null_key": "order_id IS NULL OR product_id IS NULL",
    "row_count": "least(source_rows, 3)",
    "weighed": "double(source_volume) % 1 != 0",
    "volume_sign": "signum(source_volume)",
    "revenue_size": "ceil(log(100, abs(double(source_revenue)) + 1))",
    "trailed_its_file": "last_received > day_received + INTERVAL 1 HOUR",
}


def label_items(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the items that have source rows, with their features and a ``label`` that is 1 for a break."""
    items = _with_features(entries(source, target, carry=[ARRIVAL_FIELD]))
    return items.select(
        *ITEM_KEYS, *FEATURES, has_variance().cast("int").alias("label")
    )


def unloaded_items(source: DataFrame) -> DataFrame:
    """Return the items and features of extracts that haven't been loaded yet."""
    return _with_features(
        build_side_entries(source, SOURCE, carry=[ARRIVAL_FIELD])
    ).select(*ITEM_KEYS, *FEATURES)


def train_risk(labelled_items: DataFrame) -> TermClassifier:
    """Train the risk classifier, first aggregating billions of items into a few thousand weighted examples."""
    examples = (
        labelled_items.groupBy(*FEATURES, "label")
        .count()
        .select(_feature_terms().alias("terms"), "label", "count")
    )
    return TermClassifier.fit(examples, features=2**14, shrinkage=3)


def score_risk(model: TermClassifier, items: DataFrame) -> DataFrame:
    """Replace the items' feature columns with a ``score``: the estimated probability of a break."""
    return model.score(items, _feature_terms()).drop(*FEATURES)


def _with_features(entries_df: DataFrame) -> DataFrame:
    received_at = F.when(on_side(SOURCE), F.col(ARRIVAL_FIELD.name))
    first_arrivals = (
        entries_df.filter(on_side(SOURCE))
        .groupBy(DATE_COLUMN)
        .agg(F.min(ARRIVAL_FIELD.name).alias("day_received"))
    )
    items = compute_item_balances(entries_df, last_received=F.max(received_at)).filter(
        has_rows(SOURCE)
    )
    return items.join(broadcast_days(first_arrivals), DATE_COLUMN).withColumns(
        {name: F.expr(sql) for name, sql in FEATURES.items()}
    )


def _feature_terms() -> Column:
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in FEATURES
        )
    )
