"""Quarantined records recovered from broker topic and record key."""

import datetime as dt
from evfleet.operators import envelopes as env
from evfleet.plans.can import base_dictionary
from evfleet.sources.tables import read_table
from evfleet.streaming import recovery


def test_every_quarantined_record_has_an_outcome(spark, odd):
    lost = env.quarantine(env.decode_envelopes(read_table(spark, odd, "envelopes"))).where(
        "reason IN ('unknown_topic', 'missing_bus_id')").select(*recovery.RECORD_KEY).distinct()
    got = recovery.quarantine_recovery(spark, odd)
    assert sorted(map(tuple, got.select(*recovery.RECORD_KEY).collect())) == sorted(map(tuple, lost.select(*recovery.RECORD_KEY).collect()))
