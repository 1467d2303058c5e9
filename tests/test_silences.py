"""Test streaming gap detection across many synthetic meters."""

from datetime import date, datetime, timedelta

from meterloom.streaming.silences import build_live_gaps_table
from tests.feeds import Feed
from tests.support import make_raw_record, collect_sorted_rows

DAY = date(2012, 3, 11)


def at(hours: int) -> datetime:
    return datetime(2012, 3, 12) + timedelta(hours=hours)


def test_meters_sharing_a_state_key_time_out_independently(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    feed = Feed(spark, tmp_path, "meter_readings")
    last_seen = {f"m{i:03}": i % 2 * 10 for i in range(900)}
    table = build_live_gaps_table(feed.stream, str(tmp_path / "live"))
    arrivals = enumerate([*last_seen.items(), ("busy", 40)])
    feed.deliver(
        *(
            make_raw_record(seq, meter, DAY, 0, 1, "A", at(hour))
            for seq, (meter, hour) in arrivals
        )
    )
    assert (
        max(
            progress.stateOperators[0].numRowsTotal
            for progress in table.follow(availableNow=True)
        )
        <= 256
    )
    assert collect_sorted_rows(table.read()) == [
        (meter, at(0), None, 40) for meter, h in last_seen.items() if h == 0
    ]

    feed.deliver(make_raw_record(1000, "busy", DAY, 0, 1, "A", at(50)))
    assert collect_sorted_rows(table.catch_up()) == [
        (meter, at(h), None, 50 - h) for meter, h in last_seen.items()
    ]
