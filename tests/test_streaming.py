"""Tests for the streaming jobs, which are stopped and restarted between input batches."""

from datetime import timedelta
from functools import partial

import pytest
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.submissions import current_submissions, track_submissions
from tests.helpers import NOON, create_df, mail, collect_sorted_rows

ONE_DAY = timedelta(days=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows and runs a job from its checkpoint until caught up.

    The helper returns the number of input rows Spark read. Rows count again if the job rereads them.
    """

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            create_df(spark, name, rows).write.parquet(
                str(tmp_path / name), mode="append"
            )
        streams = (read_inbox(spark, str(tmp_path / name), name) for name in tables)
        writer = job(*streams, checkpoint=str(tmp_path / "checkpoint"))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    return append_and_run


def test_late_arriving_mail_is_assigned_to_its_week_without_overwriting_newer_mail(
    spark, deliver, tmp_path
):
    table = current_submissions(spark, str(tmp_path))
    outlets = create_df(
        spark, "outlets", [(1, "AB1", "Diner North", "north@shop.example")]
    )
    job = partial(track_submissions, outlets=outlets, table=table)
    one_hour = timedelta(hours=1)
    deliver(job, mail_messages=[mail(1, "order.xlsx"), mail(2, "amend.xlsx")])
    late_messages = [
        mail(3, "older.xlsx", NOON - one_hour),
        mail(4, "last month.xlsx", NOON - 30 * ONE_DAY),
    ]
    deliver(
        job,
        mail_messages=[*late_messages, mail(5, "amend again.xlsx", NOON + one_hour)],
    )
    submissions = collect_sorted_rows(table.read(), "message_id", "submission")
    assert submissions == [(1, "order"), (4, "order"), (5, "amendment")]
