"""Each streaming job ends with the batch result, although rows arrive shuffled and the job is made to crash."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from almoner.operators.joins import SaltedKey
from almoner.plans.campaigns.sql import ENRICH_EMAIL_EVENTS
from almoner.plans.donors.sql import ASSIGN_PERSONAS
from almoner.sources.tables import SCHEMAS, read_table
from almoner.streaming import sql
from almoner.streaming.campaigns import (
    CampaignDailyActivity,
    EnrichedEvents,
    TrailingOpens,
)
from almoner.streaming.contacts import ContactSessions, SuppressionList
from almoner.streaming.gifts import ChurchGiving, DonorPersonas, GiftsAfterOpens
from almoner.streaming.job import StreamJob, read_landing_stream
from almoner.streaming.log import DatePartitionedLog
from tests.support import make_arrow_table, assert_same, rows, run_sql

EVENTS, GIFTS = "email_events", "opportunities"

# Each job with its further arguments (text names a table), its streams, and the SQL for its result.
JOBS = {
    EnrichedEvents: (["campaigns", "contacts"], [EVENTS], ENRICH_EMAIL_EVENTS),
    CampaignDailyActivity: ([], [EVENTS], sql.CAMPAIGN_DAILY_ACTIVITY),
    TrailingOpens: (["contacts"], [EVENTS], sql.TRAILING_OPENS),
    ContactSessions: ([], [EVENTS], sql.CONTACT_SESSIONS),
    SuppressionList: ([], [EVENTS], sql.SUPPRESSION_LIST),
    DonorPersonas: ([2024], [GIFTS], ASSIGN_PERSONAS),
    ChurchGiving: (["accounts"], [GIFTS], sql.CHURCH_GIVING),
    GiftsAfterOpens: ([], [GIFTS, EVENTS], sql.GIFTS_AFTER_OPENS),
}


class Landing:
    """Folders in which files arrive one by one."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root

    def deliver(self, name: str, table: pa.Table) -> None:
        folder = self.root / name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")

    def run(self, job: StreamJob, names: list[str]) -> StreamJob:
        job.catch_up(
            *(
                read_landing_stream(self.spark, name, str(self.root / name), 1)
                for name in names
            )
        )
        return job


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.mark.usefixtures("small_or_large")
@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_job_recovers_from_a_crash_between_its_write_and_the_checkpoint(
    spark, awkward_dir, folder, landing, job_type
):
    arguments, streamed, expected = JOBS[job_type]
    arguments = [
        read_table(spark, awkward_dir, value) if isinstance(value, str) else value
        for value in arguments
    ]

    def deliver_third(part: int) -> None:
        for name in streamed:
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            landing.deliver(
                name,
                table.take(
                    random.Random(0).sample(range(len(table)), len(table))[part::3]
                ),
            )

    class Crashing(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            assert batch_id == 0, "made to fail"

    deliver_third(0)
    deliver_third(1)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        landing.run(Crashing(folder / "job", *arguments), streamed)
    deliver_third(2)
    assert_same(
        landing.run(job_type(folder / "job", *arguments), streamed).result(),
        run_sql(expected, awkward_dir),
    )


def collect_results_per_batch(
    landing: Landing, job: StreamJob, *deliveries: list[tuple]
) -> list[list[tuple]]:
    """The job's result after each delivery of ``(campaign, activity, hour, minute)`` events of one contact."""
    results = []
    for events in deliveries:
        timed = [
            (campaign, None, "p", activity, datetime(2024, 1, 1, *time))
            for campaign, activity, *time in events
        ]
        landing.deliver(EVENTS, make_arrow_table(SCHEMAS[EVENTS], timed))
        results.append(rows(landing.run(job, [EVENTS]).result()))
    return results


def test_a_late_event_unites_two_sessions(folder, landing):
    deliveries = [("c", "Opened", 9, 0), ("c", "Opened", 10, 0)], [
        ("c", "Clicked", 9, 30)
    ]
    apart, united = collect_results_per_batch(
        landing, ContactSessions(folder / "job"), *deliveries
    )
    assert len(apart) == 2
    assert united == [("p", datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10), 2, 1)]


def test_a_late_earlier_unsubscribe_corrects_the_list(folder, landing):
    sends = [
        ("a", "Sent", 9, 0),
        ("b", "Sent", 10, 0),
        ("b", "Sent", 10, 5),
        ("c", "Sent", 12, 0),
    ]
    deliveries = sends, [("b", "Unsubscribed", 11, 0)], [("a", "Unsubscribed", 9, 0)]
    assert collect_results_per_batch(
        landing, SuppressionList(folder / "job"), *deliveries
    ) == [
        [],
        [("p", datetime(2024, 1, 1, 11), 1)],
        [("p", datetime(2024, 1, 1, 9), 2)],
    ]


def test_a_stream_that_starts_empty_spreads_a_hot_account_that_comes_later(
    folder, landing, as_if_large, monkeypatch
):
    join, splits = SaltedKey.join, []

    def noting_splits(key: SaltedKey, *arguments):
        splits.append(key.salts * len(key.hot_hashes))
        return join(key, *arguments)

    monkeypatch.setattr(SaltedKey, "join", noting_splits)
    landing.deliver(
        EVENTS,
        make_arrow_table(
            SCHEMAS[EVENTS], [("c", None, "hot", "Opened", datetime(2024, 1, 1))]
        ),
    )
    for n_gifts in (0, 3000):
        gifts = [(row_no, "hot", "5", "2024-01-02", "100") for row_no in range(n_gifts)]
        landing.deliver(GIFTS, make_arrow_table(SCHEMAS[GIFTS], gifts))
        assert (
            landing.run(GiftsAfterOpens(folder / "job"), [GIFTS, EVENTS])
            .result()
            .count()
            == n_gifts
        )
    assert splits[0] == 0 and max(splits) > 1


def test_a_log_only_adds_files_and_is_read_by_period(spark, folder, tmp_path):
    log = DatePartitionedLog(folder / "log", "id long, day date", "day", "month")
    sizes = {}
    written = []
    assert log.periods_between(date.min).isEmpty()
    for week in range(40):
        log.append(
            spark.range(100, numPartitions=1).selectExpr(
                "id", f"DATE '2024-01-01' + {7 * week} AS day"
            )
        )
        now = {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}
        assert sizes.items() < now.items()
        written.append(sum(now.values()) - sum(sizes.values()))
        sizes = now
    assert max(written) < 1.1 * min(written)
    february = log.periods_between(date(2024, 2, 10), date(2024, 2, 11))
    assert (len(february.inputFiles()), february.count()) == (
        4,
        400,
    ) and log.periods_between(None).isEmpty()
