"""Configuration change capture.

Cloud objects are polled as JSON.  A poll is checked (null, malformed,
duplicate keys, nesting deeper than 100 levels are rejected with a reason),
unwrapped into one snapshot per object (an instance poll is a reservation that
wraps its instances), and kept only when the object is tagged ``Owner = DBA``.
Each snapshot is flattened to its path/value leaves.  A new version is stored
when an object's leaf set differs from the one before; leaf sets compare as sets
after lower-casing and removing trailing spaces, so reordering, repeating array
elements, key order, case and trailing spaces never count as a change, while a
null and an empty string do differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_leaves import json_elements, json_leaves, json_problem
from fleetlens.functions.names import name_key
from fleetlens.functions.partitions import spread
from fleetlens.functions.sequence import with_neighbours, with_running_count
from fleetlens.session import cut_lineage

TAG_SCHEMA = "array<struct<Key:string,Value:string>>"
ID_FIELDS = {"instance": "$.InstanceId", "security_group": "$.GroupId"}
POLL_COLS = ["poll_id", "object_kind", "observed_at"]
VERSION_COLS = ["object_id", "version", "change_time", "config_json", "alert_sent"]
# The latest stored version of each object, as of latest_stored.
LATEST = ("object_id string, stored_version long, stored_time timestamp, stored_json string, "
          "stored_keys array<struct<p:string,n:boolean,v:string>>")


def checked_polls(polls: DataFrame) -> DataFrame:
    """Polls with ``problem``: null when usable, else the reason it is rejected.
    Polls that already carry ``problem`` are returned unchanged."""
    if "problem" in polls.columns:
        return polls
    return spread(polls).withColumn("problem", json_problem("payload"))


def rejected_config_polls(polls: DataFrame) -> DataFrame:
    """Quarantined polls with the reason: null, malformed, duplicate_key or too_deep."""
    return (checked_polls(polls).where(F.col("problem").isNotNull())
            .select(*POLL_COLS, F.col("problem").alias("reason")))


def _objects(checked: DataFrame) -> DataFrame:
    """Usable polls unwrapped to one row per object: its text as polled, and parsed as ``obj``."""
    ok = checked.where(F.col("problem").isNull())
    is_instance = F.col("object_kind") == "instance"
    texts = (F.when(is_instance, json_elements(F.when(is_instance, F.col("payload")), "Instances"))
             .when(F.col("object_kind") == "security_group", F.array("payload")))
    rows = ok.select(*POLL_COLS, F.explode(texts).alias("config_json")).withColumn("obj", F.try_parse_json("config_json"))
    oid = F.coalesce(*[F.when(F.col("object_kind") == kind, F.try_variant_get("obj", path, "string"))
                       for kind, path in ID_FIELDS.items()])
    return rows.withColumn("object_id", oid).where(F.col("object_id").isNotNull())


def snapshot_objects(polls: DataFrame) -> DataFrame:
    """Snapshots of usable polls, keeping the parsed object in ``obj``."""
    return _objects(checked_polls(polls))


def read_config_snapshots(polls: DataFrame) -> DataFrame:
    """One snapshot per usable poll and object: poll_id, object_id, kind, time, config_json."""
    return snapshot_objects(polls).select("poll_id", "object_id", "object_kind", "observed_at", "config_json")


def has_tag(obj: Column, key: str, value: str) -> Column:
    """Column: the object's Tags hold key = value exactly."""
    tags = F.try_variant_get(obj, "$.Tags", TAG_SCHEMA)
    return F.coalesce(F.exists(tags, lambda t: (t["Key"] == F.lit(key)) & (t["Value"] == F.lit(value))),
                      F.lit(False))


def tagged_snapshots(polls: DataFrame, key: str = "Owner", value: str = "DBA") -> DataFrame:
    """Snapshots whose Tags hold ``key = value`` exactly (case and spaces count)."""
    snaps = snapshot_objects(polls)
    return snaps.where(has_tag(F.col("obj"), key, value)).drop("obj")


def filter_by_tag(polls: DataFrame, key: str = "Owner", value: str = "DBA") -> DataFrame:
    """Polled objects tagged Owner = DBA."""
    return tagged_snapshots(polls, key, value).select("poll_id", "object_id")


def flatten_configs(snapshots: DataFrame, id_cols=("poll_id", "object_id")) -> DataFrame:
    """One row per scalar leaf occurrence of each snapshot's config_json (a bag)."""
    return (snapshots.select(*id_cols, F.inline(json_leaves("config_json")))
            .select(*id_cols, "path", "value"))


def with_leaves(versions: DataFrame) -> DataFrame:
    """Version rows with all their leaves (repeats kept)."""
    none = F.array().cast("array<struct<path:string,value:string>>")
    return versions.select(*VERSION_COLS, F.coalesce(json_leaves("config_json"), none).alias("leaves"))


def leaf_key_set(leaves: Column) -> Column:
    """Sorted distinct comparison keys of a leaf array (null value differs from '')."""
    keys = F.transform(leaves, lambda l: F.struct(
        name_key(l["path"]).alias("p"), l["value"].isNull().alias("n"),
        F.coalesce(name_key(l["value"]), F.lit("")).alias("v")))
    return F.array_sort(F.array_distinct(F.coalesce(keys, F.array().cast("array<struct<p:string,n:boolean,v:string>>"))))


def with_leaf_keys(df: DataFrame, json_col: str = "config_json") -> DataFrame:
    """Add ``keys``: the comparison key set of the document's leaves."""
    return df.withColumn("keys", leaf_key_set(json_leaves(json_col)))


def latest_stored(history: DataFrame) -> DataFrame:
    """Latest stored version per object with its leaf key set."""
    latest = (history.groupBy("object_id")
              .agg(F.max_by(F.struct("version", "change_time", "config_json"), "version").alias("h"))
              .select("object_id", F.col("h.version").alias("stored_version"),
                      F.col("h.change_time").alias("stored_time"),
                      F.col("h.config_json").alias("stored_json")))
    return latest.withColumn("stored_keys", leaf_key_set(json_leaves("stored_json")))


def detect_changes(polls: DataFrame, history: DataFrame) -> DataFrame:
    """For each tagged snapshot: does it differ from the object's latest stored version?"""
    snaps = with_leaf_keys(tagged_snapshots(polls))
    stored = latest_stored(history).select("object_id", "stored_version", "stored_keys")
    j = snaps.join(stored, "object_id", "left")
    changed = F.col("stored_version").isNull() | (F.col("keys") != F.col("stored_keys"))
    return j.select("poll_id", "object_id", changed.alias("changed"))


def _versions(snaps: DataFrame, stored: DataFrame | None) -> DataFrame:
    order = ["observed_at", "config_json"]
    seq = with_neighbours(snaps, ["object_id"], order, F.to_date("observed_at"), ["keys"], nxt=None)
    if stored is not None:
        seq = seq.join(stored, "object_id", "left")
        first_changed = F.col("stored_version").isNull() | (F.col("keys") != F.col("stored_keys"))
        base = F.coalesce(F.col("stored_version"), F.lit(0))
    else:
        first_changed = F.lit(True)
        base = F.lit(0)
    changed = F.when(F.col("prev").isNull(), first_changed).otherwise(F.col("keys") != F.col("prev.keys"))
    seq = seq.withColumn("_changed", changed).withColumn("_base", base)
    numbered = with_running_count(seq, ["object_id"], order, [F.to_date("observed_at")], "_n",
                                  flag=F.col("_changed"))
    return (numbered.where(F.col("_changed"))
            .select("object_id", (F.col("_base") + F.col("_n")).cast("long").alias("version"),
                    F.col("observed_at").alias("change_time"), "config_json", "keys"))


def build_version_history(polls: DataFrame) -> DataFrame:
    """Versions from polls alone: each object's first poll and every poll whose leaf set
    differs from the poll before (A, A, B, A gives three versions)."""
    return _versions(cut_lineage(with_leaf_keys(tagged_snapshots(polls))), None).drop("keys")


def new_versions(polls: DataFrame, latest: DataFrame) -> DataFrame:
    """New versions with their leaf ``keys``, after the latest stored ones (see ``latest_stored``).

    Each object's first new poll is compared with its latest stored version, numbering continues
    after it, and polls not newer than the stored version are skipped, so capturing again after
    storing adds nothing.
    """
    snaps = tagged_snapshots(polls).join(latest.select("object_id", "stored_time", "stored_json"), "object_id", "left")
    newer = (F.col("stored_time").isNull() | (F.col("observed_at") > F.col("stored_time"))
             | ((F.col("observed_at") == F.col("stored_time")) & (F.col("config_json") > F.col("stored_json"))))
    # Materialised once: the sequence steps read the snapshots twice, and the JSON
    # work behind them should run once.
    snaps = cut_lineage(with_leaf_keys(snaps.where(newer).drop("stored_time", "stored_json")))
    return _versions(snaps, latest.select("object_id", "stored_version", "stored_keys"))


def advance_latest(latest: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per object, as of ``latest_stored``, after storing ``versions`` (from ``new_versions``)."""
    newer = versions.select("object_id", F.col("version").alias("stored_version"), F.col("change_time").alias("stored_time"),
                            F.col("config_json").alias("stored_json"), F.col("keys").alias("stored_keys"))
    columns = [c for c in latest.columns if c != "object_id"]
    return (latest.unionByName(newer).groupBy("object_id").agg(F.max_by(F.struct(*columns), "stored_version").alias("s"))
            .select("object_id", "s.*"))


def capture_config_versions(polls: DataFrame, history: DataFrame) -> DataFrame:
    """New versions after the stored history, not yet alerted."""
    new = new_versions(polls, cut_lineage(latest_stored(history)))
    return new.drop("keys").withColumn("alert_sent", F.lit(False))


def serialize_objects(rows: DataFrame, id_col: str = "id", now: dt.datetime | None = None) -> DataFrame:
    """Any table as configuration snapshots: object_id is the id as text, config_json all
    columns in order with nulls written, observed_at is ``now``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    doc = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(F.col(id_col).cast("string").alias("object_id"),
                       F.lit(now).cast("timestamp").alias("observed_at"), doc.alias("config_json"))


def vanished_objects(polls: DataFrame, history: DataFrame, grace_hours: int = 24,
                     missed_intervals: int = 3) -> DataFrame:
    """Objects the tagged polls stopped reporting.

    An object has vanished when no tagged poll reported it, or when the time since
    its last tagged poll (up to the newest poll of any object) exceeds both
    ``grace_hours`` and ``missed_intervals`` times its own mean interval between
    polls.  Objects are not in every collector run, so the bound follows each
    object's own cadence.  Change capture never records such a disappearance: a
    deleted object, or one that lost its owner tag, is simply not polled.
    """
    seen = tagged_snapshots(polls).groupBy("object_id").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("polls"))
    newest = polls.agg(F.max("observed_at")).first()[0]
    stored = history.groupBy("object_id").agg(F.max("version").alias("last_version"),
                                              F.max("change_time").alias("last_change"))
    both = stored.join(seen, "object_id", "full_outer")
    secs = F.unix_timestamp
    mean_gap = F.when(F.col("polls") > 1, (secs("last_seen") - secs("first_seen")) / (F.col("polls") - 1))
    allowed = F.greatest(F.lit(grace_hours * 3600.0),
                         F.coalesce(mean_gap * F.lit(missed_intervals), F.lit(0.0)))
    silent = F.unix_timestamp(F.lit(newest).cast("timestamp")) - secs("last_seen")
    gone = F.col("last_seen").isNull() | (silent > allowed)
    return both.where(gone).select(
        "object_id", "last_version", "last_change", "last_seen",
        (silent / F.lit(3600.0)).alias("hours_silent"),
        F.when(F.col("last_seen").isNull(), F.lit("never_polled")).otherwise(F.lit("stopped")).alias("status"))
