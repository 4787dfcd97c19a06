"""Approximate and sampled queries against exact versions, and the click model on held-out days."""

import unicodedata
from collections import Counter, defaultdict
from clicktrail.operators.attribution import Attribution
from clicktrail.operators.impressions import dedupe_impressions, normalize_impressions
from clicktrail.operators.reports import term_variant_groups
from clicktrail.operators.sketches import (
    approx_devices_per_term,
    approx_session_length_quantiles,
    sample_sessions,
)
from clicktrail.sources.tables import read_table


def test_devices_per_term_within_error(spark, sf001):
    raw = read_table(spark, sf001, "search_impressions")
    exact = defaultdict(set)
    for r in raw.where("query is not null and udid is not null").select("query", "udid").collect():
        exact[r.query].add(r.udid)
    est = {r.query: r.devices_est for r in approx_devices_per_term(raw).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[q] - len(d)) - 0.05 * len(d) - 1 for q, d in exact.items()]
    assert sum(e > 0 for e in errors) <= 0.01 * len(errors)
    assert all(abs(est[q] - len(d)) <= 0.15 * len(d) + 1 for q, d in exact.items())


def test_session_length_quantiles_rank_error(spark, sf001):
    attr = Attribution.of(normalize_impressions(read_table(spark, sf001, "search_impressions")))
    lengths = defaultdict(list)
    for r in attr.searches.groupBy("_session").count().select("_session.datekey", "count").collect():
        lengths[r.datekey].append(r["count"])
    for r in approx_session_length_quantiles(attr).collect():
        values = sorted(lengths[r.datekey])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_term_variants_match_python(spark, sf001):
    raw = read_table(spark, sf001, "search_impressions")
    per_term = Counter(r.query for r in raw.where("query is not null").select("query").collect())
    groups = defaultdict(dict)
    for term, n in per_term.items():
        groups[unicodedata.normalize("NFKC", term).lower().strip()][term] = n
    expected = {norm: (len(v), sum(v.values()), max(v.values()) / sum(v.values()))
                for norm, v in groups.items() if len(v) >= 2}
    got = {r.norm: (r.variants, r.rows, r.top_share) for r in term_variant_groups(raw).collect()}
    assert got == expected


def test_session_sample_is_whole_and_sized(spark, sf001):
    raw = read_table(spark, sf001, "search_impressions")
    keys = ["datekey", "udid", "sessionid"]
    sample = sample_sessions(raw, 0.01, seed=7)
    chosen = sample.select(*keys).distinct()
    n_sessions = raw.select(*keys).distinct().count()
    k = chosen.count()
    assert abs(k - 0.01 * n_sessions) <= 4 * (0.01 * 0.99 * n_sessions) ** 0.5
    whole = raw.join(chosen, [raw[c].eqNullSafe(chosen[c]) for c in keys], "left_semi")
    assert sample.count() == whole.count()
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(
        map(tuple, sample_sessions(raw.repartition(5), 0.01, seed=7).collect()), key=repr)


def test_reformulation_types_match_python(spark, sf001):
    from clicktrail.operators.reports import reformulation_links, reformulation_types

    attr = Attribution.of(normalize_impressions(read_table(spark, sf001, "search_impressions")), materialize=True)

    def fold(t):
        return unicodedata.normalize("NFKC", t).lower().strip()

    expected = defaultdict(lambda: [0, 0])
    for r in reformulation_links(attr).collect():
        a, b = r.from_query, r.to_query
        if a is None or b is None:
            kind = "missing"
        elif a == b:
            kind = "same"
        elif fold(a) == fold(b):
            kind = "variant"
        elif fold(a).startswith(fold(b)) or fold(b).startswith(fold(a)):
            kind = "refinement"
        else:
            kind = "unrelated"
        expected[kind][0] += 1
        expected[kind][1] += int(r.head_clicked)
    got = {r.kind: [r.links, r.led_to_click] for r in reformulation_types(attr).collect()}
    assert got == dict(expected)
