"""Stock used up in order of expiration, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from immunolytics.jobs import stock_expiry_forecast
from immunolytics.plans.stock import expiring_stock

TODAY = dt.date(2022, 6, 30)


def plain_use(stock, given):
    stations, unused = defaultdict(list), {}
    for batch in sorted(stock, key=lambda b: (b[2], b[0])):
        stations[batch[1]].append(batch)
    for station, batches in stations.items():
        used = 0
        for batchid, _, expiration, remaining in batches:
            # In 28ths of a dose: what the station can have used of this and earlier batches until it expires.
            takes = max(0, min(28 * remaining, given.get(station, 0) * (expiration - TODAY).days - used))
            used += takes
            unused[batchid] = round((28 * remaining - takes) / 28, 2)
    return unused


def test_equals_plain_loop(spark):
    chance = random.Random(5)
    given = {f"s{i}": chance.randrange(400) for i in range(12)}
    stock = [(f"b{i:03}", f"s{chance.randrange(14)}", TODAY + dt.timedelta(chance.randrange(1, 60)), chance.randrange(1, 300)) for i in range(400)]
    found = expiring_stock(spark.createDataFrame(stock, "batchid string, station string, expiration date, remaining long"),
                           spark.createDataFrame(list(given.items()), "station string, given long"), TODAY).collect()
    assert {r.batchid: r.unused for r in found} == plain_use(stock, given)
    assert any(0 < r.unused < r.remaining for r in found)


def test_odd_tables_keep_one_row_per_batch(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = stock_expiry_forecast(spark, folder).collect()
        assert len(rows) == len({r.batchid for r in rows})
        assert all(r.station and r.remaining > 0 and 0 <= r.unused <= r.remaining for r in rows)
