"""Jobs that maintain stored tables must be idempotent across reruns and restarts."""

from datetime import date, datetime

import pytest

from tests.builders import (
    MAY_27,
    NEXT_MORNING,
    make_processed_rows,
    delivered,
    sides,
    sold,
)
from tests.compare import to_sorted_tuples
from tests.faults import SimulatedCrash, stop_at_commit
from tieout.operators.corrections import (
    UnresolvedMismatchError,
    validate_totals_match,
    repair_target_copy,
    write_corrections,
)
from tieout.operators.release import ReleaseGate
from tieout.operators.results import backfill_results, update_register, update_results
from tieout.sources.stored import StoredTable

MAY_25 = date(2024, 5, 25)
MAY_26 = date(2024, 5, 26)
JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)


@pytest.fixture
def faulty(spark):
    """A delivered day with every break type, a matching day, an undelivered day and a row with a null date."""
    source = sold("1,A,1,10; 2,A,2,20; ,,3,30.000001; 5,A,1,1; 5,A,1,1") + sold(
        "6,A,1,1", MAY_26
    )
    target = make_processed_rows(
        "2,A,1,5; 2,A,,5; ,,3,30; 4,A,4,40; 5,A,2,2"
    ) + make_processed_rows("6,A,1,1", MAY_26)
    target += make_processed_rows("7,A,7,7", MAY_25) + make_processed_rows(
        "8,A,8,8", None
    )
    return *sides(spark, source, target), delivered(spark, MAY_26, MAY_27)


def test_backfill_overwrites_only_input_days(spark, tmp_path, faulty):
    backfill_results(*faulty, str(tmp_path))
    corrected_inputs = sides(spark, sold("1,A,1,1"), make_processed_rows("1,A,1,1"))
    results = backfill_results(
        *corrected_inputs, delivered(spark, MAY_27), str(tmp_path)
    )
    assert [row[:2] for row in to_sorted_tuples(results)] == [
        (MAY_25, "error"),
        (MAY_26, "match"),
        (MAY_27, "match"),
    ]


def test_incremental_run_is_idempotent_and_rewrites_only_changed_days(
    spark, tmp_path, monkeypatch
):
    source, target = sides(
        spark,
        sold("1,A,1,1") + sold("2,A,1,1", MAY_26),
        make_processed_rows("1,A,1,1", at=JUNE),
    )

    def run_update(until=None):
        results = update_results(
            source,
            target,
            delivered(spark, MAY_26, MAY_27),
            str(tmp_path / "results"),
            until,
        )
        return to_sorted_tuples(
            results.select("business_date", "status", "previous_status", "last_run")
        )

    assert run_update(JUNE) == [
        (MAY_26, "mismatch", None, 1),
        (MAY_27, "mismatch", None, 1),
    ]
    with stop_at_commit(monkeypatch, "/results"), pytest.raises(SimulatedCrash):
        run_update()
    for until in (None, None, JUNE):
        assert run_update(until) == [
            (MAY_26, "mismatch", "mismatch", 1),
            (MAY_27, "match", "mismatch", 2),
        ]


def test_run_without_new_data_still_updates_previous_status(spark, tmp_path):
    inputs = *sides(spark, sold("1,A,1,1"), make_processed_rows("1,A,1,1")), delivered(
        spark, MAY_27
    )
    for _ in range(2):
        update_results(*inputs, str(tmp_path), JUNE)
        results = update_results(*inputs, str(tmp_path))
        assert to_sorted_tuples(
            results.select("status", "previous_status", "last_run")
        ) == [("match", "match", 1)]


def test_release_gate_publishes_and_retracts_whole_days(spark, tmp_path, monkeypatch):
    gate = ReleaseGate(spark, str(tmp_path))
    source = sold("1,A,2,2") + sold("2,A,1,1", MAY_26)
    target = (
        make_processed_rows("1,A,1,1")
        + make_processed_rows("2,A,1,1", MAY_26)
        + make_processed_rows("3,A,,", MAY_25)
        + make_processed_rows("4,A,1,1", None)
    )

    def release(target_rows):
        gate.release(
            *sides(spark, source, target_rows), delivered(spark, MAY_26, MAY_27)
        )
        return to_sorted_tuples(gate.read().select("order_id", "hold_reason"))

    assert release(target) == [
        (1, "mismatch"),
        (2, None),
        (3, "no_extract"),
        (4, "undated"),
    ]
    with stop_at_commit(monkeypatch, "/published"), pytest.raises(SimulatedCrash):
        release(target[:2] * 2)
    assert to_sorted_tuples(
        gate.published.read().select("settlement_date", "order_id")
    ) == [(MAY_26, 2)]
    assert release(target[:2] * 2) == [
        (1, None),
        (1, None),
        (2, "mismatch"),
        (2, "mismatch"),
    ]


def test_register_tracks_break_states_across_three_runs(spark, tmp_path):
    source = sold("1,A,1,1; 2,A,1,1; 3,A,1,1; ,,2,2")
    target = make_processed_rows(
        "1,A,1,1; 2,A,1,1; ,,1,1", at=JUNE
    ) + make_processed_rows("2,A,-1,-1; 4,A,1,1", at=JULY)

    def run_update(until=None):
        register = update_register(
            *sides(spark, source, target), str(tmp_path), until
        ).collect()
        return {
            row.order_id: (row.state, row.earlier_volume_variance, row.volume_variance)
            for row in register
        }

    run_update(JUNE)
    for until in (JULY, JULY, JUNE):
        assert run_update(until) == {
            None: ("changed", 2, 1),
            1: ("resolved", 1, 0),
            2: ("resolved", 1, 0),
            3: ("unchanged", 1, 1),
        }
    assert run_update() == {
        None: ("unchanged", 1, 1),
        1: ("resolved", 0, 0),
        2: ("new", 0, 1),
        3: ("unchanged", 1, 1),
        4: ("new", 0, -1),
    }


def test_corrections_are_idempotent_and_resolve_mismatches(tmp_path, faulty):
    source, target, deliveries = faulty
    with pytest.raises(UnresolvedMismatchError, match="2024-05-27"):
        validate_totals_match(*faulty)
    for _ in range(2):
        corrections = write_corrections(*faulty, str(tmp_path))
        kinds = to_sorted_tuples(corrections.select("order_id", "kind"))
        assert kinds == [(None, "adjust"), (1, "add"), (2, "adjust"), (4, "reverse")]
    corrected = target.unionByName(corrections.drop("kind"), allowMissingColumns=True)
    assert write_corrections(source, corrected, deliveries, str(tmp_path)).isEmpty()


def test_repair_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, monkeypatch, faulty
):
    store = str(tmp_path / "copy")
    target_copy = StoredTable(spark, store)
    with stop_at_commit(monkeypatch, "/copy", after=True), pytest.raises(
        SimulatedCrash
    ):
        repair_target_copy(*faulty, store)
    unaffected_files = target_copy.read([None, MAY_25, MAY_26]).inputFiles()
    with stop_at_commit(monkeypatch, "/copy"), pytest.raises(SimulatedCrash):
        repair_target_copy(*faulty, store)
    assert to_sorted_tuples(target_copy.read()) == to_sorted_tuples(faulty[1])

    assert to_sorted_tuples(repair_target_copy(*faulty, store))[-1][:6] == (
        MAY_27,
        1,
        2,
        1,
        5,
        4,
    )
    assert to_sorted_tuples(target_copy.read([MAY_27])) == make_processed_rows(
        ",,3,30.000001; 1,A,1,10; 2,A,2,20; 5,A,2,2", at=NEXT_MORNING
    )
    files = set(target_copy.read().inputFiles())
    assert set(unaffected_files) < files

    assert to_sorted_tuples(repair_target_copy(*faulty, store))[-1][:6] == (
        MAY_27,
        0,
        0,
        0,
        4,
        4,
    )
    assert set(target_copy.read().inputFiles()) == files
