"""Report subscriptions: reporting windows and client matching.

Client patterns are regular expressions, so matching them is a theta join.
It is evaluated only between the distinct client codes and the subscriptions;
the resulting (client_id, subscription_id) pairs then meet the
data through an ordinary equi-join. Each subscription's patterns are joined
into one alternation, so an event matching several patterns of a
subscription still counts once for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.functions import history as H

# Blocks that subscriptions are dealt into for matching.
MATCH_BLOCKS = 64


def subscription_windows(subscriptions: DataFrame, as_of: str = "as_of") -> DataFrame:
    """subscription_id, as_of, date_start, date_end of each subscription."""
    a = F.col(as_of)
    return subscriptions.select(
        "subscription_id",
        a.alias("as_of"),
        H.window_start(a).alias("date_start"),
        H.window_end(a).alias("date_end"),
    )


def client_matches(clients: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(client_id, subscription_id) for every subscription matching a client.

    A null or empty pattern list matches every client. Subscriptions lie in
    blocks and every client code visits each block once, so the patterns are
    tried in parallel, by one plan for any number of codes and subscriptions.
    """
    block = F.pmod(F.xxhash64("subscription_id"), F.lit(MATCH_BLOCKS)).cast("int")
    subs = subscriptions.select("subscription_id", "client_patterns", block.alias("block"))
    codes = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    visits = codes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(MATCH_BLOCKS - 1))))
    matching = H.matches_pattern_array(F.col("client_id"), F.col("client_patterns"))
    return visits.join(subs, "block").where(matching).select("client_id", "subscription_id")
