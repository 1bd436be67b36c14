"""Tests for erasing rides that belong to closed accounts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hailstone import load_tables
from hailstone.jobs.erasure import ErasureError, erase_closed_rides, folders_to_purge
from hailstone.jobs.parallel import run_in_parallel
from hailstone.plans.rides import STAGE_COLUMN_RENAMES
from hailstone.sources.stored import CommitLog, StoredTable
from tests.compare import create_df, collect_tuples
from tests.fleet import ABSENT

ERASED_RIDE_IDS = {2, 3}
EXPECTED_REPORT = [
    ("request", 3, 2, 1),
    ("dispatch", 1, 1, 2),
    ("pickup", 1, 1, 2),
    ("dropoff", 1, 1, 2),
    ("billed", 2, 1, 4),
    ("driverrating", 1, 1, 0),
    ("clientrating", 0, 0, 0),
]


@pytest.fixture
def source(spark, fleet, tmp_path) -> list[str]:
    """Return a search path of transactional stage table copies, followed by the raw tables.

    Two of the rides belong to a closed account.
    """
    fleet.client(1)
    fleet.ride(amount=None)
    fleet.ride(client=9, amount=5, gave=4)
    fleet.ride(client=9, driver=ABSENT, pickup=ABSENT, dropoff=ABSENT)
    fleet.ride(client=ABSENT, amount=7)
    fleet.rows["billed"] *= 2
    fleet.rows["request"].append(fleet.rows["request"][1])
    raw_tables = load_tables(spark, fleet.write(tmp_path / "raw"))
    copies_dir = f"{tmp_path}/copies"
    run_in_parallel(
        spark,
        list(STAGE_COLUMN_RENAMES),
        lambda name: StoredTable(spark, f"{copies_dir}/{name}").replace(
            raw_tables[name]
        ),
    )
    return [copies_dir, *raw_tables.search_path]


@pytest.mark.parametrize("stop_at", ["erasures", "billed", "finished"])
def test_resumed_erasure_matches_uninterrupted_run(
    spark, fleet, source, monkeypatch, stop_at
):
    original_commit = CommitLog.commit

    def commit_or_interrupt(log: CommitLog, record: dict) -> None:
        if log.folder.uri().endswith(f"/{stop_at}/_commits") or record.get(stop_at):
            raise InterruptedError("stopped by the test")
        original_commit(log, record)

    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, ExceptionGroup)
    ):
        patch.setattr(CommitLog, "commit", commit_or_interrupt)
        erase_closed_rides(spark, source)
    assert collect_tuples(erase_closed_rides(spark, source)) == EXPECTED_REPORT
    purge_dirs = folders_to_purge(spark, source)
    for name in STAGE_COLUMN_RENAMES:
        files = Path(source[0], name).rglob("*.parquet")
        remaining_tables = [
            pq.read_table(file) for file in files if str(file.parent) not in purge_dirs
        ]
        assert Counter(
            tuple(row.values())
            for table in remaining_tables
            for row in table.to_pylist()
        ) == Counter(row for row in fleet.rows[name] if row[0] not in ERASED_RIDE_IDS)


def test_erasure_is_idempotent_and_removes_late_arriving_rows(spark, source):
    assert collect_tuples(erase_closed_rides(spark, source)) == EXPECTED_REPORT
    files_before = set(Path(source[0]).rglob("*"))
    assert collect_tuples(erase_closed_rides(spark, source)) == EXPECTED_REPORT
    assert set(Path(source[0]).rglob("*")) == files_before

    late_df = create_df(spark, [(1, 5), (3, 1)], "request_id long, rating int")
    StoredTable(spark, f"{source[0]}/clientrating").append(late_df)
    rerun_report_df = erase_closed_rides(spark, source).where("rows_erased > 0")
    assert collect_tuples(rerun_report_df) == [("clientrating", 1, 1, 1)]


def test_erasure_rejects_raw_tables(spark, awkward):
    with pytest.raises(ErasureError, match="not stored tables"):
        erase_closed_rides(spark, awkward)
