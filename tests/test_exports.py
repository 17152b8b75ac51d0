from routeloom.core.frames import create_literal_df
from routeloom.operators.sketches import compute_weekly_estimates
from routeloom.plans import exports
from routeloom.schemas import RAW_AIRPORTS, ROUTE_SNAPSHOTS
from routeloom.sources.tables import read_table
from tests import odd_data
from tests.support import bag


def test_quarantine_overwrites_previously_rejected_rows(spark, tmp_path):
    raw_df = create_literal_df(spark, odd_data.TABLES["raw_airports"], RAW_AIRPORTS)
    exports.quarantine_airports(raw_df, str(tmp_path))
    quarantined_df = exports.quarantine_airports(
        raw_df.filter("airport_id = '7'"), str(tmp_path)
    )
    assert bag(quarantined_df, "latitude", "reason") == {("7F", "bad_coordinates"): 1}


def test_write_route_changes_is_idempotent(spark, tmp_path):
    snapshots_df = create_literal_df(spark, odd_data.ROUTE_SNAPSHOTS, ROUTE_SNAPSHOTS)
    first_run, second_run = (
        bag(exports.write_route_changes(snapshots_df, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run and set(first_run.values()) == {1}
    assert len(list(tmp_path.glob("snapshot_date=*"))) == 3


def test_daily_sketches_can_be_upserted_incrementally(spark, tmp_path):
    for rows in odd_data.ROUTE_SNAPSHOTS[:7], odd_data.ROUTE_SNAPSHOTS[4:]:
        stored_df = exports.upsert_daily_sketches(
            create_literal_df(spark, rows, ROUTE_SNAPSHOTS), str(tmp_path)
        )
    expected = {
        (fetched_at.date(), airline): 1
        for _, fetched_at, _, airline, *_ in odd_data.ROUTE_SNAPSHOTS
    }
    assert bag(stored_df, "snapshot_date", "airline") == expected


def test_late_records_are_merged_into_existing_daily_sketches(
    spark, data_dir, tmp_path
):
    snapshots_df = read_table(spark, data_dir, "route_snapshots")
    is_late = "received_at > fetched_at + INTERVAL 1 HOUR"
    assert not snapshots_df.filter(is_late).isEmpty()
    for batch_filter in f"NOT {is_late}", is_late, is_late:
        incremental_df = exports.upsert_daily_sketches(
            snapshots_df.filter(batch_filter), str(tmp_path / "in parts")
        )
    full_load_df = exports.upsert_daily_sketches(
        snapshots_df, str(tmp_path / "at once")
    )
    assert bag(compute_weekly_estimates(incremental_df)) == bag(
        compute_weekly_estimates(full_load_df)
    )
