"""User activity kept current while messages are ingested.

Two ways, both appending one row per touched user after each trigger; reading
leaves out users whose activity fell to zero (every current text invalid):

* :func:`live_activity` keeps the newest seq and validity of every user and item
  as streaming state, dealt to many small groups, and appends by how much each
  user's activity changed, so a trigger reads only the groups of its own messages;
* :func:`activity_updater` is a hook for the ingest command that recounts
  the touched users from the store's current cells (simple, but each trigger
  reads the store's score family), of which the latest version counts.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from corate.functions.scores import score_value
from corate.session import ROCKSDB_PROVIDER
from corate.sources.cells import SCORE_FAMILY, CellTable, current_cells, family_cells
from corate.sources.messages import decoded_messages

# Groups that users and items are dealt to. Python is called once for each group that a trigger
# touches, and one call takes as long as reading some thousand entries of a group.
STATE_GROUPS = 1 << 12

ACTIVITY_VERSIONS_SCHEMA = "user_id string, activity bigint, change bigint, version bigint"


def activity_updater(store: CellTable, path: str):
    """A per-batch hook that appends the touched users' recounted activity to ``path``."""

    def update(valid: DataFrame, batch_id: int) -> None:
        touched = valid.select("user_id").distinct()
        store.refresh()
        cells = family_cells(store.read(), SCORE_FAMILY).join(
            touched.withColumnRenamed("user_id", "row_key"), "row_key", "left_semi"
        )
        counts = (
            current_cells(cells)
            .where(score_value("value").isNotNull())
            .groupBy(F.col("row_key").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("activity"))
        )
        version = F.lit(time.time_ns()).cast("bigint")
        updated = touched.join(counts, "user_id", "left").select(
            "user_id", F.coalesce("activity", F.lit(0)).cast("bigint").alias("activity"), version.alias("version")
        )
        updated.write.mode("append").parquet(path)

    return update


def current_activity(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, activity`` as of the latest recount, or else the sum of all changes, users at zero left out.

    A trigger that ran twice has appended equal changes twice; they count once.
    """
    versions = spark.read.schema(ACTIVITY_VERSIONS_SCHEMA).parquet(path)
    once = versions.groupBy("user_id", "version").agg(F.max("activity").alias("activity"), F.max("change").alias("change"))
    latest = once.groupBy("user_id").agg(F.coalesce(F.max_by("activity", "version"), F.sum("change")).alias("activity"))
    return latest.where(F.col("activity") > 0)


def _rating_validity_processor() -> StatefulProcessor:
    """The keyed function of :func:`live_activity`.

    The class is made here, not at module level, so that it is shipped to
    the Python workers by value and the workers need not import this package.
    """

    class RatingValidity(StatefulProcessor):
        """Keyed by group: seq and validity of the newest message of each user and item in it."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            schema = "users array<string>, items array<string>, seqs array<bigint>, valid array<boolean>"
            self.newest = handle.getValueState("newest", schema)

        def handleInputRows(self, key, rows, timerValues=None):
            users, items, seqs, valid = self.newest.get() or ([], [], [], [])
            newest = dict(zip(zip(users, items), zip(seqs, valid)))
            before = {}
            for part in rows:
                for user, item, seq, ok in zip(*(part[c].tolist() for c in ("user_id", "item_id", "seq", "valid"))):
                    known = newest.get((user, item))
                    if known is None or seq > known[0]:
                        before.setdefault((user, item), known is not None and known[1])
                        newest[user, item] = (seq, ok)
            if before:
                users, items = zip(*newest)
                seqs, valid = zip(*newest.values())
                self.newest.update((list(users), list(items), list(seqs), list(valid)))
            changes = [(pair[0], int(newest[pair][1]) - int(was)) for pair, was in before.items() if newest[pair][1] != was]
            if changes:
                yield pd.DataFrame(changes, columns=["user_id", "change"])

        def close(self) -> None:
            pass

    return RatingValidity()


def live_activity(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Drain a message stream, keeping each user's activity current in ``path`` after every trigger.

    The streaming state store (RocksDB, which the session is switched to) holds
    for every user and item the newest ``seq`` seen and whether its text is a
    usable score.  They are dealt to groups by the hash of both, so the work for a
    user with very many messages is shared by all tasks.  A trigger reads and writes
    only the groups of its own messages; an older or replayed message changes
    nothing, and an invalid overwrite lowers the count until a valid text
    arrives.  Validity is computed on the JVM side; the keyed function only
    compares seqs and gives changes of 1 or -1, which are summed by user.
    Each trigger appends these sums under its number (read with
    :func:`current_activity`, which leaves out users at zero), so ``path``
    and ``checkpoint`` belong together: a new checkpoint needs a new path.
    """
    spark = messages.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    valid = decoded_messages(messages).where(F.col("reason").isNull()).select(
        "user_id", "item_id", "seq", score_value("score_text").isNotNull().alias("valid")
    )
    group = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(STATE_GROUPS)).alias("group")
    changes = valid.select(group, "*").groupBy("group").transformWithStateInPandas(
        statefulProcessor=_rating_validity_processor(),
        outputStructType="user_id string, change long",
        outputMode="Update",
        timeMode="None",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("user_id").agg(F.sum("change").alias("change"))
        summed.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshByPath(path)
