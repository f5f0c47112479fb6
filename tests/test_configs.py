"""Change capture and the change report on small documents built here.

All payloads, names and ids below are made up for the tests.
"""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.functions import json_leaves as json_leaves_module
from fleetlens.functions.json_leaves import json_leaves
from fleetlens.operators import configs, history
from fleetlens.schemas import CONFIG_HISTORY, CONFIG_POLLS
from tests.helpers import ts

OWNER = [{"Key": "Owner", "Value": "DBA"}]


def group(doc: dict, gid="sg-1", tags=None) -> str:
    body = dict(doc)
    body["GroupId"] = gid
    body["Tags"] = (tags if tags is not None else []) + OWNER
    return json.dumps(body)


def polls_df(spark, payloads, kind="security_group"):
    rows = [(i + 1, kind, ts(i * 60), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, CONFIG_POLLS)


def history_df(spark, docs, oid="sg-1", alerted=None):
    rows = [(oid, i + 1, ts(i * 60), d, False if alerted is None else alerted[i]) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, CONFIG_HISTORY)


def leaves_of(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(F.inline(json_leaves("t")))
    return sorted((r.path, r.value) for r in df.collect())


def test_flatten_fixture(spark):
    doc = ('{"Id":"i-1","State":{"Name":"running","Code":16},"Ebs":true,"Kernel":null,"Empty":{},"None":[],'
           '"Text":"[1]","Ports":[[80,443],[80]],"Tags":[{"Key":"Name","Value":"db1"},{"Key":"Owner","Value":"DBA"}]}')
    got = leaves_of(spark, doc)
    assert len(got) == 13
    assert ("Kernel", None) in got and ("Text", "[1]") in got and ("Ebs", "true") in got
    assert sorted(v for p, v in got if p == "Ports -> # -> #") == ["443", "80", "80"]
    assert leaves_of(spark, '[{"a":1},2]') == [("0 -> a", "1"), ("1", "2")]
    assert leaves_of(spark, "{}") == []


CASES = [
    ('{"a":1}', '{"a":2}', True),
    ('{"a":[1]}', '{"a":[1,2]}', True),
    ('{"a":[1,2]}', '{"a":[2,1]}', False),
    ('{"a":[1]}', '{"a":[1,1]}', False),
    ('{"t":[{"k":"x","v":1},{"k":"y","v":2}]}', '{"t":[{"k":"x","v":2},{"k":"y","v":1}]}', False),
    ('{"a":1}', '{"a":"1"}', False),
    ('{"a":1}', '{"a":1,"b":[]}', False),
    ('{"a":null}', '{"a":null}', False),
    ('{"a":null}', '{"a":""}', True),
    ('{"a":null}', '{}', True),
    ('{"a":1.50}', '{"a":1.5}', False),
    ('{"a":"X"}', '{"a":"x "}', False),
]


@pytest.mark.parametrize("before,after,changed", CASES)
def test_change_detection(spark, before, after, changed):
    polls = polls_df(spark, [group(json.loads(before)), group(json.loads(after))])
    versions = configs.build_version_history(polls).collect()
    assert len(versions) == (2 if changed else 1)


def test_revert_gives_three_versions(spark):
    a, b = group({"x": 1}), group({"x": 2})
    v = configs.build_version_history(polls_df(spark, [a, a, b, a])).orderBy("version").collect()
    assert [r.version for r in v] == [1, 2, 3]
    assert [json.loads(r.config_json)["x"] for r in v] == [1, 2, 1]


def test_empty_and_bad_documents(spark):
    # A made-up truncated payload between two good ones.
    polls = polls_df(spark, [group({"x": 1}), '{"GroupId": "sg-1", "x', group({"x": 1})])
    assert configs.build_version_history(polls).count() == 1
    assert [r.reason for r in configs.rejected_config_polls(polls).collect()] == ["malformed"]
    empty = polls_df(spark, [group({}, tags=[]), group({}, tags=[])])
    assert configs.build_version_history(empty).count() == 1


def test_reject_reasons(spark):
    deep = "[" * 101 + "]" * 101
    polls = polls_df(spark, [None, "{x", '{"GroupId":"sg-1","a":1,"a":2}', '{"GroupId":"sg-1","d":' + deep + "}",
                             group({"ok": 1})])
    got = {r.poll_id: r.reason for r in configs.rejected_config_polls(polls).collect()}
    assert got == {1: "null", 2: "malformed", 3: "duplicate_key", 4: "too_deep"}
    odd = polls_df(spark, ['{"GroupId":"sg-1","a":NaN}', '{"GroupId":"sg-1","a":Infinity}'])
    assert {r.reason for r in configs.rejected_config_polls(odd).collect()} == {"malformed"}


def test_tag_filter_is_exact(spark):
    polls = polls_df(spark, [
        json.dumps({"GroupId": "sg-1", "Tags": [{"Key": "Owner", "Value": "DBA"}]}),
        json.dumps({"GroupId": "sg-2", "Tags": [{"Key": "owner", "Value": "DBA"}]}),
        json.dumps({"GroupId": "sg-3", "Tags": [{"Key": "Owner", "Value": "DBA "}]}),
        json.dumps({"GroupId": "sg-4"}),
    ])
    assert [r.object_id for r in configs.filter_by_tag(polls).collect()] == ["sg-1"]


def test_instances_are_unwrapped(spark):
    inst = {"InstanceId": "i-1", "Tags": OWNER}
    payloads = [json.dumps({"Groups": [], "Instances": [inst, {"InstanceId": "i-2", "Tags": []}]}),
                json.dumps({"Groups": [], "Instances": []})]
    snaps = configs.read_config_snapshots(polls_df(spark, payloads, kind="instance")).collect()
    assert sorted(r.object_id for r in snaps) == ["i-1", "i-2"]
    assert json.loads([r for r in snaps if r.object_id == "i-1"][0].config_json) == inst


def test_unwrapping_keeps_numbers_and_texts_exact(spark):
    obj = ('{"InstanceId" : "i-1", "n": ' + "1" * 50 + ', "f": 0.' + "12" * 30 + ', "e": 1e999, "s": "a]}\\"\\u00e9", '
           '"Tags": [{"Key": "Owner", "Value": "DBA"}]}')
    wrapped = ' { "Groups" : [ [1] , {} ] , "Instances" : [ ' + obj + ' , {"InstanceId":"i-2"}, null ] , "z": 1 } '
    snaps = configs.read_config_snapshots(polls_df(spark, [wrapped, "[]", '{"Instances": 7}'], kind="instance")).collect()
    assert {r.object_id: r.config_json for r in snaps} == {"i-1": obj, "i-2": '{"InstanceId":"i-2"}'}
    for old, new in [("1" * 50, "1" * 49 + "2"), ("12" * 30, "12" * 29 + "13")]:
        polls = polls_df(spark, [wrapped, wrapped.replace(old, new)], kind="instance")
        assert configs.build_version_history(polls).where("object_id = 'i-1'").count() == 2


def test_deep_documents_that_are_cut_off_are_malformed(spark):
    deep = '{"GroupId":"sg-1","s":"]","d":' + "[" * 100_000
    polls = polls_df(spark, [deep, deep + "]" * 100_000 + "}"])
    got = {r.poll_id: r.reason for r in configs.rejected_config_polls(polls).collect()}
    assert got == {1: "malformed", 2: "too_deep"}


def test_capture_continues_history_and_rerun_adds_nothing(spark):
    a, b = group({"x": 1}), group({"x": 2})
    hist = history_df(spark, [a], alerted=[True])
    new = configs.capture_config_versions(polls_df(spark, [a, b, b]), hist)
    rows = new.collect()
    assert [(r.version, r.alert_sent) for r in rows] == [(2, False)]
    both = hist.unionByName(new)
    assert configs.capture_config_versions(polls_df(spark, [a, b, b]), both).count() == 0


def test_scenarios_added_and_removed(spark):
    base = {"InstanceType": "small", "State": {"Name": "running"}, "Volumes": []}
    changed = {"InstanceType": "large", "State": {"Name": "stopped"}, "Volumes": [{"Ebs": {"Size": 100}}]}
    hist = history_df(spark, [group(base), group(changed)])
    added = {r.entry for r in history.added_values(hist).where("version = 2").collect()}
    removed = {r.entry for r in history.removed_values(hist).where("version = 2").collect()}
    assert added == {"InstanceType : large", "State -> Name : stopped", "Volumes -> # -> Ebs -> Size : 100"}
    assert removed == {"InstanceType : small", "State -> Name : running"}
    first = {r.entry for r in history.added_values(hist).where("version = 1").collect()}
    assert "InstanceType : small" in first and "GroupId : sg-1" in first


def test_security_group_rule_added(spark):
    rule22 = {"FromPort": 22, "IpProtocol": "tcp"}
    rule443 = {"FromPort": 443, "IpProtocol": "tcp"}
    hist = history_df(spark, [group({"IpPermissions": [rule22]}), group({"IpPermissions": [rule22, rule443]})])
    added = [r.entry for r in history.added_values(hist).where("version = 2").collect()]
    assert added == ["IpPermissions -> # -> FromPort : 443"]


def test_report_marks_only_up_to_reported_version(spark):
    docs = [group({"x": 1}, tags=[{"Key": "Name", "Value": "a<b&c"}]), group({"x": 2}), group({"x": 3})]
    hist = history_df(spark, docs)
    report = history.change_report(hist).collect()
    assert len(report) == 1 and report[0].current_version == 3 and report[0].previous_version == 2
    assert report[0].object_name == "sg-1"   # version 3 has no Name tag
    acks = history.acknowledgements(history.change_report(hist))
    later = hist.unionByName(history_df(spark, docs + [group({"x": 4})]).where("version = 4"))
    flags = {r.version: r.alert_sent for r in history.mark_alerted(later, acks).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: False}


def test_render_escapes_and_orders(spark):
    docs = [group({"x": 1}, tags=[{"Key": "Name", "Value": "a<b&c"}])]
    hist = history_df(spark, docs)
    rendered = history.render_change_report(history.change_report(hist)).collect()
    assert rendered[0].position == 1
    assert "<td>a&lt;b&amp;c</td>" in rendered[0].html
    assert rendered[0].html.startswith("<tr><td>") and rendered[0].html.endswith("</table></td></tr>")
    msgs = history.report_messages(history.render_change_report(history.change_report(hist))).collect()
    assert len(msgs) == 1 and msgs[0].subject == "[Report] AWS configuration has been modified"
    assert msgs[0].body.startswith("<H3>AWS configuration has been modified</H3>")


def test_nothing_pending_gives_no_report(spark):
    hist = history_df(spark, [group({"x": 1})], alerted=[True])
    assert history.change_report(hist).count() == 0
    assert history.report_messages(history.render_change_report(history.change_report(hist))).count() == 0


def test_change_log_round_trip(spark, mid_dir):
    """Previous entries minus removed plus added give the version's entries."""
    from fleetlens.sources.tables import read_table
    hist = read_table(spark, mid_dir, "config_history")
    log = {(r.object_id, r.version): r for r in history.config_change_log(hist).collect()}
    entries = {}
    for r in history.version_entries(hist).collect():
        entries.setdefault((r.object_id, r.version), set()).add(r.key)
    for (oid, v), r in log.items():
        prev = entries.get((oid, r.previous_version), set()) if r.previous_version else set()
        rebuilt = (prev - {e.lower().rstrip(" ") for e in r.removed}) | {e.lower().rstrip(" ") for e in r.added}
        assert rebuilt == entries.get((oid, v), set())


def test_daily_config_changes_counts(spark):
    hist = history_df(spark, [group({"x": 1}), group({"x": 2}), group({"x": 2, "y": 3})])
    rows = history.daily_config_changes(hist).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.versions, r.objects_changed, r.new_objects, r.entries_added, r.entries_removed) == (3, 1, 1, 2, 1)


def test_rendered_row_is_exact(spark):
    import datetime as dt
    report = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 12, 0, 5), "a<b", "i-1", 2, 1, ["x : 1 & 2"], ["y : >"])],
        "change_time timestamp, object_name string, object_id string, current_version long, "
        "previous_version long, added array<string>, removed array<string>")
    row = history.render_change_report(report).first()
    assert row.html == ("<tr><td>2026-03-01 12:00:05</td><td>a&lt;b</td><td>i-1</td>"
                        "<td><table><tr><td>x : 1 &amp; 2</td></tr></table></td>"
                        "<td><table><tr><td>y : &gt;</td></tr></table></td></tr>")


def test_memory_for_leaves_does_not_grow_with_the_batch():
    """Python objects exist for a few documents at a time, however many Spark hands over at once."""
    document = json.dumps({f"key{i}": [{"name": str(i)}] * 3 for i in range(50)})

    def peak(function, n: int) -> int:
        texts = pa.array([document] * n)
        tracemalloc.start()
        try:
            assert len(function(texts)) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    for function in (json_leaves_module._leaves_udf.func, json_leaves_module._problem_udf.func):
        assert peak(function, 1500) < 2 * peak(function, 200)


def test_leaves_are_not_broadcast(spark, tmp_path, capsys):
    """Stored documents compress well, so their leaves can be far larger than Spark estimates."""
    docs = [json.dumps({"a": i, "b": [1, 2, i]}) for i in range(5)]
    history_df(spark, docs).write.parquet(str(tmp_path / "history"))
    stored = spark.read.schema(CONFIG_HISTORY).parquet(str(tmp_path / "history"))
    for job in (history.path_churn, history.config_change_log, history.daily_config_changes):
        job(stored).explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
        # Only the edges of each object's runs of versions may be broadcast.
        assert all("_seq_bucket" in line for line in joins), job
