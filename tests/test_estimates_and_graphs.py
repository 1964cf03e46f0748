"""Reports without reference SQL, checked against brute force or error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from sessionflow.plans import graphs, reference_sql as R, session_reports, song_reports
from tests.helpers import duck_rows


def test_distinct_listener_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, exact = duck_rows(d, R.SONG_DISTINCT_LISTENERS)
    truth = {(a, b): n for a, b, n in exact}
    got = {(r.track_id, r.track_name): r.approx_users for r in song_reports.approx_song_distinct_listeners(spark, d).collect()}
    assert set(got) == set(truth)
    for k, n in truth.items():
        assert abs(got[k] - n) <= (0.15 * n if n >= 1000 else 50)


def test_daily_listener_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, exact = duck_rows(d, R.DAILY_ACTIVE_LISTENERS)
    truth = {day: (n, p) for day, n, p in exact}
    got = {r.play_date: (r.approx_listeners, r.plays) for r in song_reports.approx_daily_active_listeners(spark, d).collect()}
    assert set(got) == set(truth)
    for day, (n, p) in truth.items():
        assert got[day][1] == p
        assert abs(got[day][0] - n) <= (0.15 * n if n >= 1000 else 50)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_heavy_hitters_cover_every_song_above_the_share(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, exact = duck_rows(d, R.SONG_PLAY_COUNTS)
    total = sum(n for _, _, n in exact)
    got = {(r.track_id, r.track_name): r.est_plays for r in song_reports.approx_heavy_hitter_songs(spark, d).collect()}
    for a, b, n in exact:
        if n >= 0.001 * total:
            assert n <= got[(a, b)] <= n + 0.0005 * total
        if n < 0.0005 * total:
            assert (a, b) not in got


def test_quantiles_are_near_the_exact_ranks(spark, data_root):
    d = f"{data_root}/odd"
    _, counts = duck_rows(d, R.SESSION_TRACK_COUNTS)
    values = sorted(c for _, c in counts)
    row = session_reports.approx_session_length_quantiles(spark, d).collect()[0]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * len(values))
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def _memberships(data_dir):
    _, rows = duck_rows(data_dir, f"WITH {R.TYPED}, {R.SESSIONS} SELECT DISTINCT session_id, track_id FROM labelled")
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coplay_components_match_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = defaultdict(list)
    for s, t in _memberships(d):
        parent.setdefault(t, t)
        by_session[s].append(t)
    for tracks in by_session.values():
        for t in tracks[1:]:
            a, b = find(tracks[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    expect = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.track_id: (r.component, r.size) for r in graphs.track_coplay_components(spark, d).collect()}
    assert got == expect


def test_pagerank_matches_dense_power_iteration(spark, data_root):
    d = f"{data_root}/sf0.001"
    _, trans = duck_rows(d, R.TRACK_TRANSITIONS)
    nodes = sorted({t for _, t in _memberships(d)})
    ix = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c, _ in trans:
        if a != b:
            w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
    got = {row.track_id: row.rank for row in graphs.track_transition_rank(spark, d).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    for t in nodes:
        assert abs(got[t] - r[ix[t]]) <= 1e-3 * r[ix[t]]
