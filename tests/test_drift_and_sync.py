"""Feature drift against direct shares, and a CSV table that follows its folder."""

from collections import Counter, defaultdict

import pytest

from ludex.plans import students


def test_feature_drift(spark, sf001):
    df = students.records(spark, sf001)
    roles, rows = students.model_roles(df.schema), df.collect()
    there = lambda v: v is not None and v == v
    values, trained = defaultdict(list), defaultdict(list)
    for r in rows:
        complete = all(there(r[c]) for c in [*roles.features, roles.target])
        for c in roles.features:
            if there(r[c]):
                values[r.source_file, c].append(r[c])
                if complete:
                    trained[c].append(r[c])
    got = {(r.source_file, r.feature): r for r in students.report_feature_drift(spark, sf001).collect()}
    assert set(got) == {(r.source_file, c) for r in rows for c in roles.features}
    for (source, c), r in got.items():
        own, base = values[source, c], trained[c]
        assert r.n_values == len(own)
        if not own or not base:
            assert r.drift is None
            continue
        share = lambda xs, test: sum(map(test, xs)) / len(xs)
        if c in roles.numeric:
            want = max(abs(share(own, lambda x: x <= v) - share(base, lambda x: x <= v)) for v in {*own, *base})
        else:
            a, b = Counter(own), Counter(base)
            want = sum(abs(a[v] / len(own) - b[v] / len(base)) for v in {*a, *b}) / 2
        assert r.drift == pytest.approx(want)
