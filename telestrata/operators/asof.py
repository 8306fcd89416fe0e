"""As-of join: each event with the state that held at its time.

States and events of a key are put into one sequence by time, and one pass carries the last state to each event. So a
key with many states and many events costs their sum, not their product, and long sequences are cut into pieces that
several tasks work on (see ``sequences.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.operators.sequences import carry_last


def join_as_of(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, columns: list[str],
               tie_order: list[str] = (), max_group_rows: int | None = None) -> DataFrame:
    """``events`` with ``columns`` of the last of the key's ``states`` dated at or before the event.

    Of states with equal times the last by ``tie_order`` counts (NULL first). Every event is returned once; without a
    state, or without a key or time, its ``columns`` are NULL. States without a key or time are ignored.
    """
    names = [f"_tie_{i}" for i in range(len(tie_order))]
    event_type = events.schema.simpleString()
    dated = (states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull())
             .select(F.col(key).alias("_key"), F.col(state_time).alias("_time"), F.lit(False).alias("_is_event"),
                     *[F.col(c).alias(name) for name, c in zip(names, tie_order, strict=True)],
                     F.struct(*columns).alias("_state"), F.lit(None).cast(event_type).alias("_event")))
    placed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    asked = events.where(placed).select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(True).alias("_is_event"),
                                        F.struct(*events.columns).alias("_event"))
    rows = carry_last(dated.unionByName(asked, allowMissingColumns=True), ["_key"], ["_time", "_is_event", *names], "_state", max_group_rows)
    found = rows.where("_is_event").select("_event.*", *[F.col(f"_state.{c}").alias(c) for c in columns])
    return found.unionByName(events.where(~placed), allowMissingColumns=True)
