"""Identity clusters and staff hierarchies against plain-Python brute force."""

import re

import pandas as pd

from spokeline.functions.text import MISSING_TOKENS, WHITESPACE
from spokeline.operators.graph import shared_links
from spokeline.plans import people


def _missing(v):
    return v is None or v == "" or v in MISSING_TOKENS


def _brute_clusters(rows):
    parent = {cid: cid for cid, *_ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for cid, email, phone in rows:
        keys = []
        if not _missing(email):
            e = email.strip(WHITESPACE).lower()
            if "@" in e:
                keys.append("e:" + e)
        if phone is not None:
            d = re.sub(r"[^0-9]", "", phone)
            if len(d) >= 10:
                keys.append("p:" + d[-10:])
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = cid
    roots = {c: find(c) for c in parent}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    return sorted((c, roots[c], sizes[roots[c]]) for c in parent)


def test_clusters_on_made_up_chains(spark):
    # Made-up contacts: 1-2 share an email (case and padding differ), 2-3 a phone,
    # 4 has an address without '@', 5 a short phone, 6 repeats 1's email.
    rows = [
        (1, " A@x.com", None),
        (2, "a@x.com", "(555) 123-4567 x"),
        (3, None, "1-555-123-4567"),
        (4, "ax.com", None),
        (5, "N/A", "12345"),
        (6, "A@X.COM", None),
        (7, "z@x.com", "5551234567"),
    ]
    customers = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = sorted(tuple(r) for r in people.identity_clusters(customers).collect())
    assert got == _brute_clusters(rows)
    assert {r[0]: r[1] for r in got}[7] == 1


def test_clusters_match_brute_force_on_odd_tables(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/customers.parquet")
    rows = [(int(r.customer_id), r.email, r.phone) for r in raw.itertuples()]
    customers = spark.read.parquet(f"{odd_dir}/customers.parquet")
    assert sorted(tuple(r) for r in people.identity_clusters(customers).collect()) == _brute_clusters(rows)


def test_only_shared_groups_give_links(spark):
    # one group of 500 nodes, and a group for each node that nobody shares
    rows = [(n, "all") for n in range(500)] + [(n, f"own {n}") for n in range(1000)]
    links = [tuple(r) for r in shared_links(spark.createDataFrame(rows, "node long, grp string")).collect()]
    assert 499 <= len(links) < 2 * 500
    assert all(near < node < 500 for node, near in links)
    assert {node for node, _ in links} == set(range(1, 500))


def test_golden_record_takes_smallest_member_with_a_value(spark):
    # Made-up customers forming one cluster through a shared email.
    rows = [
        (3, "carl", "  o'neil ", "c@x.com", "555-000-1111"),
        (1, None, "smith", "C@x.com ", "N/A"),
        (1, "ann", "smith", "c@x.com", None),
        (2, "bob", "", "c@x.com", "555-000-2222"),
    ]
    customers = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string")
    clusters = people.identity_clusters(customers)
    golden = people.golden_records(customers, clusters).collect()
    assert len(golden) == 1
    g = golden[0]
    assert (g.cluster_id, g.member_count, g.first_name, g.last_name, g.email, g.phone) == (
        1, 3, "Ann", "Smith", "c@x.com", "555-000-2222")


def _brute_chain(mgr):
    out = []
    for s in mgr:
        seen, cur = [s], s
        while True:
            m = mgr[cur]
            if m is None:
                out.append((s, cur, len(seen) - 1, "top"))
                break
            if m not in mgr:
                out.append((s, cur, len(seen) - 1, "broken"))
                break
            if m in seen:
                out.append((s, None, None, "cycle"))
                break
            seen.append(m)
            cur = m
    return sorted(out, key=str)


def _brute_span(mgr):
    below, direct = {}, {}
    for s, m in mgr.items():
        if m is not None and m in mgr:
            direct.setdefault(m, set()).add(s)
    for s in mgr:
        cur, seen = s, {s}
        while True:
            m = mgr[cur]
            if m is None or m not in mgr:
                break
            if m != s:
                below.setdefault(m, set()).add(s)
            if m in seen:
                break
            seen.add(m)
            cur = m
    return sorted((m, len(direct[m]), len(below.get(m, set()) - {m})) for m in direct)


def test_chains_and_spans_on_made_up_hierarchy(spark):
    # 1 top; 2,3 under 1; 4 under 2; 5 under 99 (unknown); 6<->7 cycle; 8 under 6.
    mgr = {1: None, 2: 1, 3: 1, 4: 2, 5: 99, 6: 7, 7: 6, 8: 6}
    staffs = spark.createDataFrame(list(mgr.items()), "staff_id long, manager_id long")
    assert sorted((tuple(r) for r in people.reporting_chain(staffs).collect()), key=str) == _brute_chain(mgr)
    assert sorted(tuple(r) for r in people.span_of_control(staffs).collect()) == _brute_span(mgr)


def test_chains_and_spans_match_brute_force_on_odd_tables(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/staffs.parquet")
    mgr = {int(r.staff_id): (None if pd.isna(r.manager_id) else int(r.manager_id)) for r in raw.itertuples()}
    staffs = spark.read.parquet(f"{odd_dir}/staffs.parquet")
    assert sorted((tuple(r) for r in people.reporting_chain(staffs).collect()), key=str) == _brute_chain(mgr)
    assert sorted(tuple(r) for r in people.span_of_control(staffs).collect()) == _brute_span(mgr)


def test_chain_follows_deep_chains_and_long_cycles(spark):
    # A 300-long chain to one top, a 50-node cycle with a tail, and a broken chain.
    mgr = {1: None}
    mgr.update({i: i - 1 for i in range(2, 301)})
    mgr.update({1000 + i: 1000 + (i + 1) % 50 for i in range(50)})
    mgr.update({2000: 1010, 2001: 2000})
    mgr.update({3000: 777777, 3001: 3000, 3002: 3001})
    staffs = spark.createDataFrame(list(mgr.items()), "staff_id long, manager_id long")
    assert sorted((tuple(r) for r in people.reporting_chain(staffs).collect()), key=str) == _brute_chain(mgr)


def test_golden_records_match_brute_force_on_odd_tables(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/customers.parquet")
    rows = [(int(r.customer_id), r.email, r.phone) for r in raw.itertuples()]
    cluster_of = {c: root for c, root, _ in _brute_clusters(rows)}
    clean = {
        "first_name": lambda v: v.strip(WHITESPACE).title(),
        "last_name": lambda v: v.strip(WHITESPACE).title(),
        "email": lambda v: v.strip(WHITESPACE).lower(),
        "phone": lambda v: v.strip(WHITESPACE),
    }
    expected = {}
    for r in raw.itertuples():
        cid = int(r.customer_id)
        rec = expected.setdefault(cluster_of[cid], {"ids": set(), **{f: None for f in clean}})
        rec["ids"].add(cid)
        for f, fn in clean.items():
            v = getattr(r, f)
            if not _missing(v):
                cand = (cid, fn(v))
                if rec[f] is None or cand < rec[f]:
                    rec[f] = cand
    want = sorted(
        (k, len(v["ids"]), *[v[f][1] if v[f] else None for f in clean]) for k, v in expected.items()
    )
    customers = spark.read.parquet(f"{odd_dir}/customers.parquet")
    golden = people.golden_records(customers, people.identity_clusters(customers))
    assert sorted(tuple(r) for r in golden.collect()) == want
