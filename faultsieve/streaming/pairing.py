"""A one-to-one stream-stream join that keeps only unmatched rows in state.

Spark's built-in stream-stream join retains every row unless a watermark is set, which would drop late data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ids that differ only in this many low bits share a state row. This bounds its size and avoids a Python call per unit.
_STATE_BUCKET_BITS = 8


def join_streams_by_id(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two streams on ``id``, emitting a row as soon as both sides arrive. Ids must be unique per stream.

    The first row to arrive is buffered with no timeout and evicted from state once it is matched.
    """
    sides = {"left": left, "right": right}
    left_json, right_json = (
        df.select(
            "id",
            lit(name).alias("side"),
            to_json(struct(*df.drop("id").columns)).alias("half"),
        )
        for name, df in sides.items()
    )
    grouped = (
        left_json.unionByName(right_json)
        .withColumn("group", shiftright("id", _STATE_BUCKET_BITS))
        .groupBy("group")
    )
    joined_df = grouped.applyInPandasWithState(
        _join_with_state,
        outputStructType="id bigint, left string, right string",
        stateStructType="ids array<bigint>, halves array<string>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    parsed_df = joined_df.withColumns(
        {name: from_json(name, df.drop("id").schema) for name, df in sides.items()}
    )
    return parsed_df.select("id", "left.*", "right.*")


def _join_with_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    unmatched = dict(zip(*state.get, strict=True)) if state.exists else {}
    matches = []
    for pdf in arrivals:
        for id_, side, payload in zip(
            pdf["id"].tolist(), pdf["side"], pdf["half"], strict=True
        ):
            if (buffered_payload := unmatched.pop(id_, None)) is None:
                unmatched[id_] = payload
            else:
                matches.append(
                    (id_, payload, buffered_payload)
                    if side == "left"
                    else (id_, buffered_payload, payload)
                )
    if unmatched:
        state.update((list(unmatched), list(unmatched.values())))
    else:
        state.remove()
    if matches:
        yield pd.DataFrame(matches, columns=["id", "left", "right"])
