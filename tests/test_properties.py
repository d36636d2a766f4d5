"""Property tests for invariants that must hold for any input."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import (
    MAY_27,
    NEXT_MORNING,
    make_processed_rows,
    delivered,
    sides,
    sold,
)
from tests.compare import to_sorted_tuples
from tieout import day_reports
from tieout.operators.breaks import score_days
from tieout.operators.entries import SOURCE, TARGET, entries
from tieout.operators.items import find_paired_items, reconcile, find_unpaired_items
from tieout.operators.payloads import paginate_items, with_payloads
from tieout.operators.sampling import monetary_unit_sample
from tieout.operators.screens import KeySummary, fingerprint_days
from tieout.operators.totals import build_archive_entries

AMOUNTS = st.decimals(-(10**15), 10**15, places=6) | st.sampled_from(
    [Decimal("0.005"), Decimal(0), Decimal(1)]
)
PROCESSED_ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "", "A", "a"]),
        st.none() | AMOUNTS,
        st.none() | AMOUNTS,
        st.sampled_from([MAY_27, date(2024, 5, 28)]),
        st.just(NEXT_MORNING),
    ),
    min_size=8,
    max_size=40,
)

# Limit the number of examples because each one triggers several Spark jobs.
few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def to_extract_rows(rows):
    return [(order_id, product, "settled", *rest) for order_id, product, *rest in rows]


@few_examples
@given(PROCESSED_ROWS, AMOUNTS, st.randoms())
def test_equivalent_target_is_clean_regardless_of_row_splits_and_order(
    spark, rows, split_amount, rng
):
    target_rows = [
        (order_id, product, *amounts, day, loaded_at)
        for order_id, product, quantity, revenue, day, loaded_at in rows
        for amounts in ((quantity, split_amount), (None, (revenue or 0) - split_amount))
    ]
    rng.shuffle(target_rows)
    entries_df = entries(*sides(spark, to_extract_rows(rows), target_rows))
    assert {row.verdict for row in score_days(entries_df).collect()} == {"clean"}
    assert all(row.same_content for row in fingerprint_days(entries_df).collect())


@few_examples
@given(PROCESSED_ROWS, PROCESSED_ROWS)
def test_every_item_is_either_paired_or_unpaired(spark, source, target):
    entries_df = entries(*sides(spark, to_extract_rows(source), target))
    paired = to_sorted_tuples(find_paired_items(entries_df))
    for side, rows in ((SOURCE, source), (TARGET, target)):
        key_counts = Counter(
            item[:3]
            for item in paired + to_sorted_tuples(find_unpaired_items(entries_df, side))
        )
        assert key_counts == Counter(
            {(day, order_id, product) for order_id, product, _, _, day, _ in rows}
        )


@few_examples
@given(PROCESSED_ROWS, st.integers(1, 5000))
def test_every_sample_point_hits_one_item(spark, rows, points):
    sample_df = monetary_unit_sample(
        *sides(spark, to_extract_rows(rows) + sold("9,A,1,0.01"), []), points
    )
    assert sum(row.hits for row in sample_df.collect()) == points


def test_payload_is_independent_of_page_size_and_report_counts_omitted_items(spark):
    source = sold(";".join(f"{n},[{n}],2,2" for n in range(25)))
    target = make_processed_rows(";".join(f"{n},[{n}],1,1" for n in range(25)))
    result = reconcile(
        build_archive_entries(*sides(spark, source, target), delivered(spark, MAY_27))
    )
    pages_df = paginate_items(result.items, page_items=2)
    assert [page[1:3] for page in to_sorted_tuples(pages_df)] == [
        *((page_number, 2) for page_number in range(1, 13)),
        (13, 1),
    ]
    payload = with_payloads(result.summary, pages_df).first().payload
    assert (
        payload
        == with_payloads(result.summary, paginate_items(result.items)).first().payload
    )
    assert [
        item["order_id"] for item in json.loads(payload)["mismatched_orders"]
    ] == list(range(25))

    report = day_reports(result).first()
    assert (report.listed_items, report.omitted_items) == (25, 5)
    assert report.report.endswith(
        "| 19 | [19] | 2.00 | 1.00 | 2.00 | 1.00 |\n\nFurther mismatched items not shown: 5."
    )


def test_stored_key_summary_finds_missing_keys_without_target_table(spark, tmp_path):
    june_1 = date(2024, 6, 1)
    source_df, target_df = sides(
        spark,
        sold("1,A,1,1; 2,A,1,2; ,A,1,1") + sold("1,A,1,3", june_1),
        make_processed_rows("1,A,9,9"),
    )
    KeySummary(spark, str(tmp_path)).build(target_df)
    assert to_sorted_tuples(KeySummary(spark, str(tmp_path)).missing(source_df)) == [
        (MAY_27, 2, "A", 2),
        (june_1, 1, "A", 3),
    ]
