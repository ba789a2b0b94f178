"""As-of lookups between two event frames that share a key, without forming pairs.

Both lookups stack the two frames, sort each key's rows by time and read a
running aggregate at each probe row. The work per key is one sort of its rows,
so a key with many events on both sides costs n log n, never n times m.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stack(events: DataFrame, probes: DataFrame, keys: Sequence[str], time: str,
           weight: str | None, probes_first: bool) -> DataFrame:
    probe_rank, event_rank = (0, 1) if probes_first else (1, 0)
    ev = events.select(*keys, F.col(time).alias("_t"), F.lit(event_rank).alias("_kind"),
                       (F.col(weight).cast("long") if weight else F.lit(1).cast("long")).alias("_w"),
                       F.col(time).alias("_event_t"))
    pr = probes.withColumn("_t", F.col(time)).withColumn("_kind", F.lit(probe_rank)) \
        .withColumn("_w", F.lit(0).cast("long")).withColumn("_event_t", F.lit(None).cast(events.schema[time].dataType))
    return pr.unionByName(ev, allowMissingColumns=True)


def prior_totals(events: DataFrame, probes: DataFrame, keys: Sequence[str], time: str,
                 weight: str | None, name: str) -> DataFrame:
    """Each probe row with ``name`` = total ``weight`` of events with the same keys and an earlier time.

    Events at the same time as the probe are not counted (strictly earlier).
    ``weight`` None counts events.
    """
    w = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = _stack(events, probes, keys, time, weight, probes_first=True)
    out = stacked.withColumn(name, F.sum("_w").over(w)).filter(F.col("_kind") == 0)
    return out.drop("_t", "_kind", "_w", "_event_t")


def latest_before(events: DataFrame, probes: DataFrame, keys: Sequence[str], time: str, name: str,
                  inclusive: bool = False) -> DataFrame:
    """Each probe row with ``name`` = latest event time for its keys before its own time.

    Strictly before by default; ``inclusive`` also accepts an event at the same
    time. NULL when there is none.
    """
    w = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = _stack(events, probes, keys, time, None, probes_first=not inclusive)
    probe_kind = 1 if inclusive else 0
    out = stacked.withColumn(name, F.max("_event_t").over(w)).filter(F.col("_kind") == probe_kind)
    return out.drop("_t", "_kind", "_w", "_event_t")


def latest_row_before(events: DataFrame, probes: DataFrame, keys: Sequence[str], time: str, order: str, columns: Sequence[str],
                      name: str) -> DataFrame:
    """Each probe row with ``name``: of its keys' events at or before its ``time``, the one with the highest ``order``.

    ``name`` is a struct of ``order`` and ``columns``, NULL where no event is that
    early. Events may be ordered differently by ``order`` than by time.
    """
    event = F.struct(order, *columns)
    stacked = (probes.withColumn("_event", F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType)).withColumn("_probe", F.lit(1))
               .unionByName(events.select(*keys, time, event.alias("_event"), F.lit(0).alias("_probe")), allowMissingColumns=True))
    w = Window.partitionBy(*keys).orderBy(time, "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stacked.withColumn(name, F.max("_event").over(w)).filter("_probe = 1").drop("_event", "_probe")
