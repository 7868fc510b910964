"""Approximate statistics against exact ones."""

from collections import Counter


from litmine.operators import sketches


def skewed_terms(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 40 + [(f"t{i % 997}",) for i in range(20000)]
    return spark.createDataFrame(rows, "term string").repartition(7)


def test_heavy_hitters_bounds(spark):
    df = skewed_terms(spark)
    phi = 0.001
    exact = Counter(r.term for r in df.collect())
    total = sum(exact.values())
    got = {r.term: r.approx_tf for r in sketches.heavy_hitters(df, "term", phi).collect()}
    for term, tf in exact.items():
        if tf >= phi * total:
            assert term in got
        if tf < (phi - 0.0001) * total:
            assert term not in got
    for term, est in got.items():
        assert exact[term] <= est <= exact[term] + 0.0001 * total


def test_distinct_within_five_percent(spark):
    df = skewed_terms(spark)
    est = sketches.approx_distinct(df, "term").collect()[0].approx
    assert abs(est - 999) <= 0.05 * 999


def test_quantiles_are_observed_values(spark):
    values = [i * i % 1013 for i in range(5000)] + [0] * 300
    df = spark.createDataFrame([(v,) for v in values], "length long")
    rows = sketches.quantiles(df, "length", [0.5, 0.9, 0.99]).collect()
    n = len(values)
    for r in rows:
        assert r.value in set(values)
        assert sum(1 for v in values if v <= r.value) / n >= r.q - 0.01
        assert sum(1 for v in values if v < r.value) / n <= r.q + 0.01
        assert r.max_length == max(values)
