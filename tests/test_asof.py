import random
from datetime import datetime, timedelta

from loanrisk.operators.asof import with_next_event


def test_forward_asof_join_matches_brute_force_search(spark):
    rng = random.Random(1)

    def random_key_and_time():
        return rng.choice([1, 1, 1, 2, 3, None]), datetime(1969, 12, 31) + timedelta(
            minutes=20 * rng.randrange(150)
        )

    rows = [(row_id, *random_key_and_time()) for row_id in range(500)]
    events = {random_key_and_time(): event_id for event_id in range(120)}
    left_df = spark.createDataFrame(rows, "n int, k int, at timestamp_ntz")
    events_df = spark.createDataFrame(
        [(v, *event) for event, v in events.items()], left_df.schema
    )
    joined_df = with_next_event(left_df, events_df.toDF("v", "k", "at"), "k", "at", "v")
    expected = []
    for row_id, key, time in rows:
        later_events = [
            (k, at) for k, at in events if k is not None and k == key and at > time
        ]
        expected.append(
            (row_id, key, time, events[min(later_events)] if later_events else None)
        )
    assert sorted(joined_df.collect()) == expected
