"""Jobs without a SQL statement, checked against plain Python over the scale-0.01 tables."""

import json
import math
from collections import defaultdict

import pandas as pd

from fleetlens.plans import configs as cjobs
from fleetlens.plans import fleet as fjobs
from fleetlens.sources.tables import table_path


def load(mid_dir, name):
    return pd.read_parquet(table_path(mid_dir, name))


def key(s):
    return None if s is None else s.lower().rstrip(" ")


def utc_naive(t):
    t = pd.Timestamp(t)
    return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()


def registry(mid_dir):
    reg = {}
    for r in load(mid_dir, "db_servers").sort_values("id").itertuples():
        reg.setdefault(key(r.server_name), r.cluster_group)
    return reg


def enriched(mid_dir):
    fleet = load(mid_dir, "fleet_waits")
    reg = registry(mid_dir)
    fleet = fleet[fleet.server_name.map(key).isin(reg.keys())].copy()
    fleet["cluster_group"] = fleet.server_name.map(lambda s: reg[key(s)])
    return fleet


def test_active_servers_within_error(spark, mid_dir):
    f = enriched(mid_dir)
    f["hour"] = f.collect_time.map(lambda t: utc_naive(t).replace(minute=0, second=0, microsecond=0))
    exact = f.groupby(["cluster_group", "hour"], dropna=False).server_name.nunique()
    got = {(r.cluster_group, r.hour): r.servers for r in fjobs.approx_active_servers(spark, mid_dir).collect()}
    assert len(got) == len(exact)
    for (c, h), n in exact.items():
        c = None if isinstance(c, float) and math.isnan(c) else c
        est = got[(c, h)]
        assert est == n if n <= 10 else abs(est - n) <= 0.05 * n


def test_quantile_ranks_within_error(spark, mid_dir):
    f = enriched(mid_dir)
    groups = {(None if isinstance(c, float) else c, w): sorted(float(x) for x in g.wait_sec)
              for (c, w), g in f.groupby(["cluster_group", "wait_type"], dropna=False)}
    for r in fjobs.approx_wait_quantiles(spark, mid_dir).collect():
        vals = groups[(r.cluster_group, r.wait_type)]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * len(vals) - 1e-9 <= target <= hi + 0.01 * len(vals) + 1e-9


def test_anomalies_match_dense_computation(spark, mid_dir):
    f = load(mid_dir, "fleet_waits")
    f["hour"] = f.collect_time.map(lambda t: utc_naive(t).replace(minute=0, second=0, microsecond=0))
    f["v"] = f.wait_sec.astype(float)
    hourly = f.groupby(["server_name", "wait_type", "hour"]).v.sum()
    cut = pd.Timestamp("2026-03-29").to_pydatetime()
    expected = set()
    for server, g in f.groupby("server_name"):
        hours = sorted(set(g.hour))
        train = [h for h in hours if h < cut]
        if len(train) < 24:
            continue
        for wtype in set(g.wait_type):
            vals = [hourly.get((server, wtype, h), 0.0) for h in train]
            mean = sum(vals) / len(vals)
            std = math.sqrt(sum((x - mean) ** 2 for x in vals) / len(vals))
            if std <= 0:
                continue
            for h in hours:
                if h >= cut:
                    v = hourly.get((server, wtype, h), 0.0)
                    if v > mean + 4 * std:
                        expected.add((server, wtype, h))
    got = {(r.server_name, r.wait_type, r.hour) for r in fjobs.wait_anomalies(spark, mid_dir).collect()}
    assert got == expected


def first_name(doc, oid):
    tags = doc.get("Tags") if isinstance(doc, dict) else None
    if isinstance(tags, list):
        for t in tags:
            if isinstance(t, dict) and key(t.get("Key")) == "name":
                v = t.get("Value")
                return oid if v is None else str(v)
    return oid


def test_object_names(spark, mid_dir):
    h = load(mid_dir, "config_history")
    expected = {(r.object_id, r.version): first_name(json.loads(r.config_json), r.object_id) for r in h.itertuples()}
    got = {(r.object_id, r.version): r.object_name for r in cjobs.object_names(spark, mid_dir).collect()}
    assert got == expected


def test_state_intervals(spark, mid_dir):
    h = load(mid_dir, "config_history")
    h = h[h.object_id.str.startswith("i-")].sort_values(["object_id", "version"])
    expected = []
    for oid, g in h.groupby("object_id"):
        runs = []
        for r in g.itertuples():
            doc = json.loads(r.config_json)
            state = doc.get("State", {}).get("Name") if isinstance(doc.get("State"), dict) else None
            state = key(state) if state is not None else None
            if not runs or runs[-1][2] != state:
                runs.append([oid, r.version, state, utc_naive(r.change_time), None])
        for a, b in zip(runs, runs[1:]):
            a[4] = b[3]
        expected += [tuple(x) for x in runs]
    got = [(r.object_id, r.from_version, r.state, r.started_at, r.ended_at)
           for r in cjobs.instance_state_intervals(spark, mid_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_open_ingress(spark, mid_dir):
    h = load(mid_dir, "config_history")
    h = h[h.object_id.str.startswith("sg-")]
    latest = h.sort_values("version").groupby("object_id").tail(1)
    expected = set()
    for r in latest.itertuples():
        doc = json.loads(r.config_json)
        for p in doc.get("IpPermissions") or []:
            for rng in p.get("IpRanges") or []:
                if rng.get("CidrIp") == "0.0.0.0/0":
                    as_int = (lambda x: None if x is None else int(x))
                    expected.add((r.object_id, doc.get("GroupName"), None if p.get("IpProtocol") is None
                                  else str(p.get("IpProtocol")), as_int(p.get("FromPort")), as_int(p.get("ToPort"))))
    got = {tuple(r) for r in cjobs.open_ingress_rules(spark, mid_dir).collect()}
    assert got == expected


def test_waits_around_changes(spark, mid_dir):
    h = load(mid_dir, "config_history")
    f = load(mid_dir, "fleet_waits")
    f["host"] = f.server_name.map(lambda s: key(s.split("\\")[0]))
    f["t"] = f.collect_time.map(utc_naive)
    sums = defaultdict(lambda: [0, 0])
    for r in h[h.object_id.str.startswith("i-") & (h.version >= 2)].itertuples():
        name = key(first_name(json.loads(r.config_json), r.object_id))
        t = utc_naive(r.change_time)
        near = f[(f.host == name) & (f.t >= t - pd.Timedelta(hours=24)) & (f.t < t + pd.Timedelta(hours=24))]
        for x in near.itertuples():
            sums[(r.object_id, r.version, x.server_name, x.wait_type)][0 if x.t < t else 1] += x.wait_sec
    expected = {k: (v[0], v[1]) for k, v in sums.items() if v[0] > 0 or v[1] > 0}
    got = {(r.object_id, r.version, r.server_name, r.wait_type): (r.sec_before, r.sec_after)
           for r in cjobs.waits_around_config_changes(spark, mid_dir).collect()}
    assert got == expected


def test_wait_categories_add_up(spark, mid_dir):
    from fleetlens.operators.analytics import wait_family
    f = enriched(mid_dir)
    f["day"] = f.collect_time.map(lambda t: utc_naive(t).date())
    totals = f.groupby(["day", "cluster_group"], dropna=False).wait_sec.sum()
    rows = fjobs.cluster_wait_categories(spark, mid_dir).collect()
    sums = defaultdict(float)
    for r in rows:
        sums[(r.day, r.cluster_group)] += float(r.wait_sec)
    for (d, c), v in totals.items():
        c = None if isinstance(c, float) and math.isnan(c) else c
        assert abs(sums[(d, c)] - float(v)) < 1e-6
    fam = {r.wait_type: r.f for r in spark.createDataFrame(
        [("LCK_M_X",), ("pageiolatch_sh",), ("WRITELOG",), ("WRITELOGX",), ("HADR_SYNC_COMMIT",), ("FOO",)],
        "wait_type string").select("wait_type", wait_family().alias("f")).collect()}
    assert fam == {"LCK_M_X": "lock", "pageiolatch_sh": "buffer_io", "WRITELOG": "log_io", "WRITELOGX": "other",
                   "HADR_SYNC_COMMIT": "replication", "FOO": "other"}


def _version_leaf_sets(mid_dir):
    from fleetlens.functions.json_leaves import leaves
    h = load(mid_dir, "config_history")
    out = {}
    for r in h.itertuples():
        out[(r.object_id, r.version)] = leaves(r.config_json) or []
    prev = {}
    for oid, g in h.groupby("object_id"):
        vs = sorted(g.version)
        for a, b in zip([None] + vs, vs):
            prev[(oid, b)] = a
    return out, prev


def test_added_and_removed_entries(spark, mid_dir):
    leaves_of, prev = _version_leaf_sets(mid_dir)

    def entries(k):
        by_key = {}
        for p, v in leaves_of.get(k, []):
            text = p + " : " + ("" if v is None else v)
            by_key.setdefault(key(text), []).append(text)
        return {kk: min(v) for kk, v in by_key.items()}

    want_added, want_removed = set(), set()
    for k, p in prev.items():
        cur = entries(k)
        before = entries((k[0], p)) if p is not None else {}
        want_added |= {(k[0], k[1], cur[x]) for x in cur.keys() - before.keys()}
        want_removed |= {(k[0], k[1], before[x]) for x in before.keys() - cur.keys()}
    got_added = {tuple(r) for r in cjobs.added_values(spark, mid_dir).collect()}
    got_removed = {tuple(r) for r in cjobs.removed_values(spark, mid_dir).collect()}
    assert got_added == want_added and got_removed == want_removed


def test_path_churn(spark, mid_dir):
    leaves_of, prev = _version_leaf_sets(mid_dir)

    def leaf_keys(k):
        return {(key(p), v is None, key(v) if v is not None else "") for p, v in leaves_of.get(k, [])}

    changes, objects = defaultdict(int), defaultdict(set)
    for k, p in prev.items():
        if p is None:
            continue
        diff = leaf_keys(k) ^ leaf_keys((k[0], p))
        for path in {d[0] for d in diff}:
            changes[path] += 1
            objects[path].add(k[0])
    want = {(pth, n, len(objects[pth])) for pth, n in changes.items()}
    got = {tuple(r) for r in cjobs.path_churn(spark, mid_dir).collect()}
    assert got == want


def test_config_inventory(spark, mid_dir):
    from fleetlens.functions.json_leaves import leaves
    h = load(mid_dir, "config_history")
    latest = h.sort_values("version").groupby("object_id").tail(1)
    want = {}
    for r in latest.itertuples():
        doc = json.loads(r.config_json)
        state = doc.get("State") if isinstance(doc.get("State"), dict) else {}
        place = doc.get("Placement") if isinstance(doc.get("Placement"), dict) else {}
        perms = doc.get("IpPermissions")
        want[r.object_id] = (r.version, first_name(doc, r.object_id), doc.get("InstanceType"), state.get("Name"),
                             place.get("AvailabilityZone"), doc.get("GroupName"),
                             len(perms) if isinstance(perms, list) else None, len(leaves(r.config_json)))
    got = {r.object_id: (r.version, r.object_name, r.instance_type, r.state, r.availability_zone, r.group_name,
                         r.inbound_rules, r.leaves)
           for r in cjobs.config_inventory(spark, mid_dir).collect()}
    assert got == want


def test_vanished_objects(spark, mid_dir):
    from pyspark.sql import functions as F

    from fleetlens.operators.configs import tagged_snapshots
    from fleetlens.sources.tables import read_table
    polls = read_table(spark, mid_dir, "config_polls")
    seen = {r.object_id: [utc_naive(x) for x in r.ts] for r in tagged_snapshots(polls).groupBy("object_id")
            .agg(F.collect_list("observed_at").alias("ts")).collect()}
    newest = max(utc_naive(t) for t in load(mid_dir, "config_polls").observed_at)
    stored = set(load(mid_dir, "config_history").object_id)
    want = set()
    for o in stored | set(seen):
        if o not in seen:
            want.add(o)
            continue
        ts = sorted(seen[o])
        gap = (ts[-1] - ts[0]).total_seconds() / (len(ts) - 1) if len(ts) > 1 else 0.0
        if (newest - ts[-1]).total_seconds() > max(24 * 3600.0, 3 * gap):
            want.add(o)
    got = {r.object_id for r in cjobs.vanished_objects(spark, mid_dir).collect()}
    assert got == want


def test_apply_retention(spark, mid_dir):
    from collections import Counter

    from fleetlens.plans import waits as wjobs
    d = load(mid_dir, "server_deltas")
    cutoff = pd.Timestamp("2026-04-05").to_pydatetime()
    want = Counter((r.source_server, r.server_name, utc_naive(r.collect_time), r.wait_type, r.wait_sec, r.wait_count)
                   for r in d.itertuples() if utc_naive(r.collect_time) > cutoff)
    got = Counter(tuple(r) for r in wjobs.apply_retention(spark, mid_dir).collect())
    assert got == want


def test_collector_keeps_fourteen_days_of_significant_waits(spark, small_dir):
    from pyspark.sql import functions as F

    from fleetlens.plans import waits as wjobs
    cutoff = pd.Timestamp("2026-03-29", tz="UTC").to_pydatetime()
    want = {tuple(r) for r in wjobs.significant_waits(spark, small_dir).where(F.col("collect_time") > cutoff).collect()}
    got = {tuple(r) for r in wjobs.collect_wait_deltas(spark, small_dir).collect()}
    assert got == want


def test_detect_changes(spark, mid_dir):
    from fleetlens.functions.json_leaves import leaves
    from fleetlens.operators.configs import tagged_snapshots
    from fleetlens.sources.tables import read_table

    def keys(text):
        return {(key(p), v is None, key(v) if v is not None else "") for p, v in (leaves(text) or [])}
    h = load(mid_dir, "config_history")
    latest = {r.object_id: keys(r.config_json) for r in h.sort_values("version").groupby("object_id").tail(1).itertuples()}
    snaps = tagged_snapshots(read_table(spark, mid_dir, "config_polls")).collect()
    want = {(r.poll_id, r.object_id, r.object_id not in latest or keys(r.config_json) != latest[r.object_id])
            for r in snaps}
    got = {tuple(r) for r in cjobs.detect_changes(spark, mid_dir).collect()}
    assert got == want


def test_serialize_objects(spark, mid_dir):
    servers = load(mid_dir, "db_servers")
    got = {r.object_id: r for r in cjobs.serialize_objects(spark, mid_dir).collect()}
    assert len(got) == len(servers)
    for r in servers.itertuples():
        row = got[str(r.id)]
        doc = json.loads(row.config_json)
        assert list(doc) == ["id", "server_name", "cluster_group"]
        assert doc == {"id": r.id, "server_name": r.server_name,
                       "cluster_group": None if pd.isna(r.cluster_group) else r.cluster_group}
        assert row.observed_at == pd.Timestamp("2026-04-12").to_pydatetime()


def test_snapshot_leaves_round_trip(spark, mid_dir):
    """Leaves of the unwrapped snapshots equal the leaves of each raw payload's objects."""
    from collections import Counter

    from fleetlens.functions.json_leaves import leaves, problem
    from fleetlens.operators import configs as ops
    from fleetlens.sources.tables import read_table
    got = Counter((r.poll_id, r.object_id, r.path, r.value) for r in
                  ops.flatten_configs(ops.read_config_snapshots(read_table(spark, mid_dir, "config_polls"))).collect())
    want = Counter()
    for r in load(mid_dir, "config_polls").itertuples():
        if r.payload is None or problem(r.payload) is not None:
            continue
        doc = json.loads(r.payload)
        objs = doc.get("Instances", []) if r.object_kind == "instance" else [doc]
        for o in objs:
            oid = o.get("InstanceId") if r.object_kind == "instance" else o.get("GroupId")
            if oid is not None:
                for p, v in leaves(json.dumps(o)):
                    want[(r.poll_id, oid, p, v)] += 1
    assert got == want
