"""Hours in which an instance sent data out and was called, on whole tables."""

import datetime as dt

from netspend.sources.schemas import AUDIT_TRAIL, FLOW_RECORDS
from netspend.streaming.actors import traffic_with_callers

HOUR = dt.datetime(2026, 3, 1, 5, tzinfo=dt.timezone.utc)


def test_hours_with_traffic_and_calls(spark):
    def flow(instance, minute, size, target="52.1.2.3"):
        return dict.fromkeys(FLOW_RECORDS.names) | {
            "instance_id": instance, "start": int(HOUR.timestamp()) + 60 * minute, "bytes": size, "dstaddr": target, "action": "ACCEPT"}

    def call(number, instance, minute, user):
        return dict.fromkeys(AUDIT_TRAIL.names) | {
            "audit_id": number, "resource_name": instance, "event_time": HOUR + dt.timedelta(minutes=minute), "username": user}

    flows = [flow("i-a", 0, 5), flow("i-a", 59, 7), flow("i-a", 60, 1), flow("i-b", 3, 9), flow("i-c", 3, 9, "10.0.0.1"), flow("-", 3, 9)]
    calls = [call(1, "i-a", 1, "zoe"), call(1, "i-a", 1, "zoe"), call(2, "i-a", 2, "Al"), call(3, "i-a", 3, None),
             call(4, "i-b", 4, None), call(5, "i-c", 4, "zoe"), call(6, "-", 4, "zoe")]
    got = traffic_with_callers(spark.createDataFrame(flows, FLOW_RECORDS), spark.createDataFrame(calls, AUDIT_TRAIL), "1 day")
    assert sorted(tuple(r)[1:] for r in got.collect()) == [("i-a", 12, 2, 3, ["Al", "zoe"]), ("i-b", 9, 1, 1, [])]
