"""Connection counts: how many of the latest flows share a flow's hosts or service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.frames import global_rank

# What the flows of a window must have in common to be counted.
SHARED = {
    "ct_srv_src": ["service", "source_ip"],
    "ct_srv_dst": ["service", "destination_ip"],
    "ct_src_ltm": ["source_ip"],
    "ct_dst_ltm": ["destination_ip"],
    "ct_dst_src_ltm": ["source_ip", "destination_ip"],
}


def connection_counts(flows: DataFrame, window_flows: int = 100, block_rows: int = 100_000) -> DataFrame:
    """For each flow, how many of the last `window_flows` flows of the whole network resemble it, itself included.

    `flows` has one row per id. Flows are numbered by time, then id, and counted in blocks of consecutive numbers.
    A block also gets the few flows just before it, so no window is cut and a busy host is spread over all
    blocks. A count is null if the flow lacks a value that it compares.
    """
    columns = ["id", "event_time", "service", "source_ip", "destination_ip"]
    # Numbers fall with time: the flows before a flow have the numbers after its own.
    numbered = global_rank(flows.select(columns), ["event_time", "id"], "number")
    own = F.floor(F.col("number") / block_rows)
    newer = F.floor((F.col("number") - window_flows + 1) / block_rows)
    rows = numbered.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, F.greatest(newer, F.lit(0))))))
    rows = rows.repartition("block")
    counts = {}
    for name, shared in SHARED.items():
        window = Window.partitionBy("block", *shared).orderBy("number").rangeBetween(0, window_flows - 1)
        complete = F.lit(True)
        for c in shared:
            complete &= F.col(c).isNotNull()
        counts[name] = F.when(complete, F.count("*").over(window))
    return rows.withColumns(counts).where("block = own").select("id", *SHARED)
