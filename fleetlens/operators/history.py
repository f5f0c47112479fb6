"""The stored configuration history and the change report built from it.

Each stored version of an object is paired with the object's greatest earlier
version.  Its *entries* are the texts ``path : value`` of its leaves (a null value
shown as empty), compared after lower-casing and removing trailing spaces;
added entries are those of the version missing from its predecessor, removed
entries the reverse.  The report shows, per object with unalerted versions, the
latest pending version against its predecessor; reported versions are then
marked alerted up to the version shown, so versions stored later stay pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_leaves import json_leaves
from fleetlens.functions.names import host_key, name_key
from fleetlens.functions.sequence import with_neighbours, with_running_count
from fleetlens.operators.configs import TAG_SCHEMA
from fleetlens.session import cut_lineage

# Versions per chunk when one object's history is split over tasks.
VERSION_CHUNK = 4096

REPORT_SUBJECT = "[Report] AWS configuration has been modified"
REPORT_HEADER_CELLS = ("Change Detected On", "Object Name", "Object ID",
                       "New (modified) Values", "Old (deleted) Values")
# Report rows that one task joins; the joined parts make up the message.
REPORT_PART_ROWS = 1000


def _version_chunk() -> Column:
    return F.floor(F.col("version") / F.lit(VERSION_CHUNK))


def latest_versions(history: DataFrame) -> DataFrame:
    """Newest stored version of each object, alerted or not."""
    return (history.groupBy("object_id")
            .agg(F.max_by(F.struct("version", "change_time", "alert_sent"), "version").alias("h"))
            .select("object_id", "h.version", "h.change_time", "h.alert_sent"))


def pending_changes(history: DataFrame) -> DataFrame:
    """Versions not yet alerted; a null flag is not pending."""
    return history.where(F.col("alert_sent") == F.lit(False)).select("object_id", "version", "change_time")


def latest_pending(history: DataFrame) -> DataFrame:
    """Per object with pending versions: the highest pending version and, independently,
    the latest pending change time."""
    return (pending_changes(history).groupBy("object_id")
            .agg(F.max("version").alias("current_version"), F.max("change_time").alias("change_time")))


def previous_version(history: DataFrame) -> DataFrame:
    """Each stored version with the object's greatest earlier version (null for the first)."""
    v = history.select("object_id", "version").distinct()
    paired = with_neighbours(v, ["object_id"], ["version"], _version_chunk(), ["version"], nxt=None)
    return paired.select("object_id", "version", F.col("prev.version").alias("previous_version"))


def display_name(config_json: str) -> Column:
    """The Value of the first top-level Tags element whose Key is 'Name' (compared by
    name_key), else the object id."""
    tags = F.try_variant_get(F.try_parse_json(config_json), "$.Tags", TAG_SCHEMA)
    first = F.try_element_at(F.filter(tags, lambda t: name_key(t["Key"]) == F.lit("name")), F.lit(1))
    return F.coalesce(first["Value"], F.col("object_id"))


def object_names(history: DataFrame) -> DataFrame:
    """Display name of each version from its Name tag."""
    return history.select("object_id", "version", display_name("config_json").alias("object_name"))


def version_leaves(history: DataFrame) -> DataFrame:
    """Every leaf occurrence of every stored version (a bag, original text)."""
    return (history.select("object_id", "version", F.inline(json_leaves("config_json")))
            .select("object_id", "version", "path", "value"))


def version_entries(history: DataFrame) -> DataFrame:
    """Distinct entries of each version: comparison key and its smallest spelling."""
    text = F.concat(F.col("path"), F.lit(" : "), F.coalesce(F.col("value"), F.lit("")))
    return (version_leaves(history).select("object_id", "version", text.alias("entry"))
            .groupBy("object_id", "version", name_key("entry").alias("key"))
            .agg(F.min("entry").alias("entry")))


def _diffs(history: DataFrame):
    # Spark takes leaves to be as small as the compressed documents they come from, and would send
    # them all through the driver to broadcast them; the hints keep these joins spread out.
    # Entries are read four times below; materialise them so each document is parsed once.
    entries = cut_lineage(version_entries(history))
    pairs = previous_version(history)
    prev_entries = entries.select("object_id", F.col("version").alias("previous_version"), "key")
    added = (entries.join(pairs.hint("merge"), ["object_id", "version"], "inner")
             .join(prev_entries.hint("merge"), ["object_id", "previous_version", "key"], "left_anti")
             .select("object_id", "version", "entry"))
    removed = (pairs.where(F.col("previous_version").isNotNull())
               .join(entries.withColumnRenamed("version", "previous_version").hint("merge"),
                     ["object_id", "previous_version"], "inner")
               .join(entries.select("object_id", "version", "key").hint("merge"), ["object_id", "version", "key"], "left_anti")
               .select("object_id", "version", "entry"))
    return added, removed, pairs


def added_values(history: DataFrame) -> DataFrame:
    """Entries of each version absent from its previous version (a first version adds all)."""
    return _diffs(history)[0]


def removed_values(history: DataFrame) -> DataFrame:
    """Entries of each version's previous version absent from it."""
    return _diffs(history)[1]


def _entry_arrays(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("object_id", "version").agg(F.array_sort(F.collect_list("entry")).alias(name))


def _or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.array().cast("array<string>")).alias(name)


def config_change_log(history: DataFrame) -> DataFrame:
    """Every stored version with its previous version and sorted added and removed entries."""
    added, removed, pairs = _diffs(history)
    base = history.select("object_id", "version", "change_time").join(pairs.hint("merge"), ["object_id", "version"], "left")
    out = (base.join(_entry_arrays(added, "added").hint("merge"), ["object_id", "version"], "left")
           .join(_entry_arrays(removed, "removed").hint("merge"), ["object_id", "version"], "left"))
    return out.select("object_id", "version", "previous_version", "change_time",
                      _or_empty("added"), _or_empty("removed"))


def entries_of(config_json: str) -> Column:
    """A document's entries as (key, entry), distinct and sorted by key, each in its smallest spelling."""
    text = lambda leaf: F.concat(leaf["path"], F.lit(" : "), F.coalesce(leaf["value"], F.lit("")))
    none = F.array().cast("array<struct<key:string,entry:string>>")
    pairs = F.transform(json_leaves(config_json), lambda leaf: F.struct(name_key(text(leaf)).alias("key"), text(leaf).alias("entry")))
    return F.array_sort(F.array_distinct(F.coalesce(pairs, none)))


def compare_documents(pairs: DataFrame, later: str, earlier: str) -> DataFrame:
    """Add ``added`` and ``removed``: sorted entries that only one of two documents of a row has.

    A missing document has no entries.  Documents are compared inside their row, without a shuffle.
    """
    both = pairs.select("*", entries_of(later).alias("_later"), entries_of(earlier).alias("_earlier"))

    def only_in(one: str, other: str) -> Column:
        keys = F.array_except(F.transform(one, lambda e: e["key"]), F.transform(other, lambda e: e["key"]))
        first_spelling = F.filter(one, lambda e, i: (i == 0) | (F.get(F.col(one), i - 1)["key"] != e["key"]))
        return F.array_sort(F.transform(F.filter(first_spelling, lambda e: F.array_contains(keys, e["key"])),
                                        lambda e: e["entry"]))

    return both.select("*", only_in("_later", "_earlier").alias("added"),
                       only_in("_earlier", "_later").alias("removed")).drop("_later", "_earlier")


def change_report(history: DataFrame) -> DataFrame:
    """One row per object with pending versions: its latest pending version against the
    version before, newest first.  Only these two documents are parsed."""
    document = F.struct("version", "config_json")
    upto = (history.select("object_id", "version", "config_json").join(latest_pending(history), "object_id")
            .where(F.col("version") <= F.col("current_version")))
    earlier = F.when(F.col("version") < F.col("current_version"), F.col("version"))
    shown = (upto.groupBy("object_id", "change_time", "current_version")
             .agg(F.max_by(document, "version").alias("now"), F.max_by(document, earlier).alias("before"))
             .select("*", F.col("now.config_json").alias("now_json"), F.col("before.config_json").alias("before_json")))
    return (compare_documents(shown, "now_json", "before_json")
            .select("change_time", display_name("now_json").alias("object_name"), "object_id", "current_version",
                    F.col("before.version").alias("previous_version"), "added", "removed")
            .orderBy(F.desc("change_time"), F.asc("object_id")))


def net_config_changes(history: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """What changed on balance in each object between two moments, whatever happened in between.

    An object's state at a moment is its highest version stored until then; without a state at
    ``start`` every entry is added.  Objects whose two states have the same entries have no row.
    """
    document = F.struct("version", "config_json")

    def state_at(moment: dt.datetime) -> Column:
        return F.max_by(document, F.when(F.col("change_time") <= F.lit(moment), F.col("version")))

    states = history.groupBy("object_id").agg(state_at(start).alias("earlier"), state_at(end).alias("later"))
    moved = states.where(F.col("later").isNotNull() & ~F.col("later.version").eqNullSafe(F.col("earlier.version")))
    moved = moved.select("*", F.col("later.config_json").alias("later_json"), F.col("earlier.config_json").alias("earlier_json"))
    return (compare_documents(moved, "later_json", "earlier_json").where((F.size("added") > 0) | (F.size("removed") > 0))
            .select("object_id", display_name("later_json").alias("object_name"), F.col("earlier.version").alias("from_version"),
                    F.col("later.version").alias("to_version"), "added", "removed"))


def html_escape(c: Column) -> Column:
    """Column with &, < and > escaped for HTML."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def _cell_table(col: str) -> Column:
    rows = F.transform(F.col(col), lambda e: F.concat(F.lit("<tr><td>"), html_escape(e), F.lit("</td></tr>")))
    return F.concat(F.lit("<td><table>"), F.array_join(rows, ""), F.lit("</table></td>"))


def render_change_report(report: DataFrame) -> DataFrame:
    """One HTML table row per report row, numbered in report order (newest first)."""
    when = F.date_format("change_time", "yyyy-MM-dd HH:mm:ss")
    html = F.concat(
        F.lit("<tr><td>"), html_escape(when), F.lit("</td><td>"), html_escape(F.col("object_name")),
        F.lit("</td><td>"), html_escape(F.col("object_id")), F.lit("</td>"),
        _cell_table("added"), _cell_table("removed"), F.lit("</tr>"))
    numbered = with_running_count(
        report.select("change_time", "object_id", html.alias("html")), keys=[],
        order=[F.desc("change_time"), F.asc("object_id")],
        bucket=[-F.unix_date(F.to_date("change_time"))], out="position")
    return numbered.select(F.col("position").cast("int"), "object_id", "html")


def report_messages(rendered: DataFrame, part_rows: int = REPORT_PART_ROWS) -> DataFrame:
    """The mail message (subject, body) of a rendered report, none when it has no rows.

    The body is the heading, a bordered table with the header row, the rows by
    position and the closing tag.  Rows are joined in parts of ``part_rows`` first.
    """
    heading = "<H3>" + REPORT_SUBJECT.replace("[Report] ", "") + "</H3>"
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in REPORT_HEADER_CELLS) + "</tr>"

    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")

    parts = (rendered.withColumn("part", F.floor((F.col("position") - 1) / F.lit(part_rows)).cast("long"))
             .groupBy("part").agg(joined("position", "html").alias("rows")))
    message = parts.groupBy().agg(joined("part", "rows").alias("rows")).where("rows <> ''")
    return message.select(
        F.lit(REPORT_SUBJECT).alias("subject"),
        F.concat(F.lit(heading + '<table border="1">' + header), F.col("rows"), F.lit("</table>")).alias("body"))


def acknowledgements(report: DataFrame) -> DataFrame:
    """What a sent report acknowledges: each object up to the version it showed."""
    return report.select("object_id", F.col("current_version").alias("through_version"))


def with_acknowledged(history: DataFrame, acks: DataFrame) -> DataFrame:
    """History after acknowledging: flags become true up to each object's acknowledged version."""
    through = acks.groupBy("object_id").agg(F.max("through_version").alias("through"))
    j = history.join(through, "object_id", "left")
    flag = (F.when(F.col("through").isNotNull() & (F.col("version") <= F.col("through"))
                   & (F.col("alert_sent") == F.lit(False)), F.lit(True))
            .otherwise(F.col("alert_sent")))
    return j.withColumn("alert_sent", flag).select(history.columns)


def mark_alerted(history: DataFrame, acks: DataFrame) -> DataFrame:
    """The alert flag of each version after acknowledging."""
    return with_acknowledged(history, acks).select("object_id", "version", "alert_sent")


def path_churn(history: DataFrame) -> DataFrame:
    """Per path (lower-cased, right-trimmed): versions in which it changed, and across how many objects."""
    leaves = version_leaves(history).select(
        "object_id", "version", name_key("path").alias("p"), F.col("value").isNull().alias("n"),
        F.coalesce(name_key("value"), F.lit("")).alias("v")).distinct()
    # As in _diffs, leaves are far larger than Spark estimates, so no join may broadcast them.
    leaves = cut_lineage(leaves).hint("merge")
    pairs = previous_version(history).where(F.col("previous_version").isNotNull()).hint("merge")
    cur = leaves.join(pairs, ["object_id", "version"], "inner")
    prev_side = leaves.withColumnRenamed("version", "previous_version").hint("merge")
    only_cur = cur.join(prev_side, ["object_id", "previous_version", "p", "n", "v"], "left_anti")
    prev = pairs.join(prev_side, ["object_id", "previous_version"], "inner")
    only_prev = prev.join(leaves, ["object_id", "version", "p", "n", "v"], "left_anti")
    changed = (only_cur.select("object_id", "version", "p")
               .unionByName(only_prev.select("object_id", "version", "p")).distinct())
    return changed.groupBy(F.col("p").alias("path_key")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("object_id").alias("objects"))


def instance_state_intervals(history: DataFrame) -> DataFrame:
    """Runs of equal run state (State -> Name) over each instance's consecutive versions."""
    inst = history.where(F.col("object_id").startswith("i-")).select(
        "object_id", "version", "change_time",
        name_key(F.try_variant_get(F.try_parse_json("config_json"), "$.State.Name", "string")).alias("state"))
    seq = with_neighbours(inst, ["object_id"], ["version"], _version_chunk(), ["state"], nxt=None)
    starts = seq.where(F.col("prev").isNull() | ~F.col("state").eqNullSafe(F.col("prev.state")))
    runs = with_neighbours(starts.drop("prev"), ["object_id"], ["version"], _version_chunk(),
                           ["change_time"], prev=None)
    return runs.select("object_id", F.col("version").alias("from_version"), "state",
                       F.col("change_time").alias("started_at"), F.col("next.change_time").alias("ended_at"))


def open_ingress_rules(history: DataFrame) -> DataFrame:
    """Inbound rules open to 0.0.0.0/0 in each security group's latest stored version."""
    latest = (history.where(F.col("object_id").startswith("sg-")).groupBy("object_id")
              .agg(F.max_by("config_json", "version").alias("config_json")))
    doc = latest.select("object_id", F.try_parse_json("config_json").alias("doc"))
    perms = doc.select("object_id", F.try_variant_get("doc", "$.GroupName", "string").alias("group_name"),
                       F.explode(F.try_variant_get("doc", "$.IpPermissions", "array<variant>")).alias("perm"))
    ranges = perms.select(
        "object_id", "group_name",
        F.try_variant_get("perm", "$.IpProtocol", "string").alias("ip_protocol"),
        F.try_variant_get("perm", "$.FromPort", "int").alias("from_port"),
        F.try_variant_get("perm", "$.ToPort", "int").alias("to_port"),
        F.explode(F.try_variant_get("perm", "$.IpRanges", "array<variant>")).alias("rng"))
    return (ranges.where(F.try_variant_get("rng", "$.CidrIp", "string") == F.lit("0.0.0.0/0"))
            .select(F.col("object_id").alias("group_id"), "group_name", "ip_protocol", "from_port", "to_port")
            .distinct())


def waits_around_config_changes(history: DataFrame, fleet: DataFrame, hours: int = 24) -> DataFrame:
    """For each instance change (version 2 on), the matching database server's wait seconds
    per wait type in the ``hours`` before and after the change.

    A server matches when its host part (before the first backslash) equals the
    instance's Name tag.  The join is on (host, day), each change being sent to the
    days its window touches, so a busy server is split by day rather than joined in
    one task; the exact window is applied after the join.
    """
    changes = (history.where(F.col("object_id").startswith("i-") & (F.col("version") >= 2))
               .join(object_names(history), ["object_id", "version"], "inner")
               .select("object_id", "version", "change_time", name_key("object_name").alias("host")))
    lo = F.col("change_time") - F.expr(f"INTERVAL {hours} HOURS")
    hi = F.col("change_time") + F.expr(f"INTERVAL {hours} HOURS")
    changes = changes.select("*", F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("day"))
    rows = fleet.select("server_name", "collect_time", "wait_type", "wait_sec",
                        host_key("server_name").alias("host"), F.to_date("collect_time").alias("day"))
    j = changes.join(rows, ["host", "day"], "inner").where(
        (F.col("collect_time") >= lo) & (F.col("collect_time") < hi))
    before = F.col("collect_time") < F.col("change_time")
    zero = F.lit(0).cast("decimal(26,2)")
    sums = j.groupBy("object_id", "version", "server_name", "wait_type").agg(
        F.coalesce(F.sum(F.when(before, F.col("wait_sec"))), zero).alias("sec_before"),
        F.coalesce(F.sum(F.when(~before, F.col("wait_sec"))), zero).alias("sec_after"))
    return sums.where((F.col("sec_before") > 0) | (F.col("sec_after") > 0))


def daily_config_changes(history: DataFrame) -> DataFrame:
    """Per UTC day of change_time: versions stored, objects changed, entries added and removed
    (first versions count as new objects, not as changes)."""
    log = config_change_log(history)
    return log.groupBy(F.to_date("change_time").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(F.when(F.col("previous_version").isNotNull(), F.col("object_id"))).alias("objects_changed"),
        F.sum(F.when(F.col("previous_version").isNull(), 1).otherwise(0)).cast("long").alias("new_objects"),
        F.sum(F.when(F.col("previous_version").isNotNull(), F.size("added")).otherwise(0)).cast("long")
        .alias("entries_added"),
        F.sum(F.size("removed")).cast("long").alias("entries_removed"))


def config_inventory(history: DataFrame) -> DataFrame:
    """The latest stored state of every object as typed columns: kind, name, instance type,
    run state, zone, private address, group name, inbound rule count and leaf count."""
    latest = (history.groupBy("object_id")
              .agg(F.max_by(F.struct("version", "change_time", "config_json"), "version").alias("h"))
              .select("object_id", "h.version", "h.change_time", "h.config_json"))
    names = object_names(latest.withColumn("alert_sent", F.lit(None).cast("boolean")))
    doc = F.try_parse_json("config_json")

    def text(path):
        return F.try_variant_get(doc, path, "string")
    kind = (F.when(F.col("object_id").startswith("i-"), F.lit("instance"))
            .when(F.col("object_id").startswith("sg-"), F.lit("security_group")).otherwise(F.lit("other")))
    return latest.join(names, ["object_id", "version"], "left").select(
        "object_id", kind.alias("kind"), "object_name", "version", "change_time",
        text("$.InstanceType").alias("instance_type"), text("$.State.Name").alias("state"),
        text("$.Placement.AvailabilityZone").alias("availability_zone"),
        text("$.PrivateIpAddress").alias("private_ip"), text("$.GroupName").alias("group_name"),
        F.when(F.try_variant_get(doc, "$.IpPermissions", "array<variant>").isNotNull(),
               F.size(F.try_variant_get(doc, "$.IpPermissions", "array<variant>"))).alias("inbound_rules"),
        F.size(F.coalesce(json_leaves("config_json"),
                          F.array().cast("array<struct<path:string,value:string>>"))).alias("leaves"))
