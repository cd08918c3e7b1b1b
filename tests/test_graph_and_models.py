"""Identity clusters against a brute-force union-find, approximate answers
against exact ones, and held-out accuracy of the learned device type."""

from pyspark.sql import functions as F

from rulecast.operators import graph
from rulecast.operators.graph import connected_components
from rulecast.plans import identity, learned, link_audits, profile_audits, store_jobs
from rulecast.sources.intermediate import stored


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        find(n)
        by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_a_chain_and_isolated_nodes(spark):
    # a long chain needs many rounds without shortcutting; z stays alone
    edges = [(f"n{i:02d}", f"k{i}") for i in range(12)] + [(f"n{i + 1:02d}", f"k{i}") for i in range(12)]
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(13)] + [("z",)], "node string")
    got = {r["node"]: r["component"] for r in
           connected_components(nodes, spark.createDataFrame(edges, "node string, key string")).collect()}
    want = brute_components(edges)
    want["z"] = "z"
    assert got == want


def test_later_rounds_leave_settled_nodes_alone(spark, monkeypatch):
    # a table that joins all nodes once per round would show as many joins as there are rounds
    joins = []

    def watched(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stored(df)

    monkeypatch.setattr(graph, "stored", watched)
    links = spark.range(200).selectExpr("format_string('n%03d', id) AS a", "format_string('n%03d', id + 1) AS b")
    got = graph.components_of_links(links).collect()
    assert sorted(map(tuple, got)) == [(f"n{i:03d}", "n000") for i in range(201)]
    assert max(joins) <= 3


def test_identity_clusters_match_union_find(spark, sf001, duck):
    con = duck(sf001)
    rows = con.execute("""
        SELECT 'cmdb_asset:' || raw_id, 'serial:' || upper(trim(serial_number, ' ')) FROM cmdb_asset
        UNION ALL SELECT 'cmdb_asset:' || raw_id, 'host:' || upper(trim(split_part(fqdn, '.', 1), ' ')) FROM cmdb_asset
        UNION ALL SELECT 'scan_host:' || raw_id, 'host:' || upper(trim(name, ' ')) FROM scan_host
        UNION ALL SELECT 'agent_report:' || raw_id, 'serial:' || upper(trim(serial_number, ' ')) FROM agent_report
        UNION ALL SELECT 'agent_report:' || raw_id, 'host:' || upper(trim(hostname, ' ')) FROM agent_report
    """).fetchall()
    edges = [(n, k) for n, k in rows if k is not None and k.split(":", 1)[1] not in ("", "NULL")]
    want = brute_components(edges)
    got = identity.device_identity_clusters(spark, sf001).collect()
    assert len(got) == len({(r["source"], r["raw_id"]) for r in got})
    for r in got:
        node = f"{r['source']}:{r['raw_id']}"
        assert r["cluster_id"] == want.get(node, node)


def test_duplicate_candidates_share_a_cluster(spark, sf001):
    dup = identity.duplicate_entity_candidates(spark, sf001)
    assert dup.where(F.col("group_size") < 2).count() == 0
    assert dup.where(F.col("group_id") > F.col("entity_id")).count() == 0


def test_distinct_estimates_within_bounds(spark, sf001):
    est = profile_audits.approx_distinct_os(spark, sf001).collect()
    assert len(est) == 3
    for r in est:
        table = {"cmdb_asset": "os", "scan_host": "os", "agent_report": "os_version"}[r["source"]]
        exact = spark.read.parquet(f"{sf001}/{r['source']}.parquet").agg(F.count_distinct(table)).first()[0]
        assert abs(r["est_distinct"] - exact) <= 0.05 * exact
    per_value = store_jobs.approx_distinct_entities_per_value(spark, sf001)
    exact = spark.read.parquet(f"{sf001}/attribute_store.parquet").groupBy(
        "entity_type", "column_name", "value").agg(F.count_distinct("entity_id").alias("n"))
    keys = ["entity_type", "column_name", "value"]
    joined = per_value.join(exact.select(*[F.col(k).alias(f"x_{k}") for k in keys], "n"),
                            [per_value[k].eqNullSafe(F.col(f"x_{k}")) for k in keys], "full")
    assert joined.where(F.col("n").isNull() | F.col("est_entities").isNull()).count() == 0
    assert joined.where((F.col("n") <= 100) & (F.col("est_entities") != F.col("n"))).count() == 0


def test_fanout_quantiles_rank_error(spark, sf001):
    row = profile_audits.approx_link_fanout_quantiles(spark, sf001).first()
    fan = [r["n_links"] for r in link_audits.link_fanout(spark, sf001).collect()]
    assert row["n_entities"] == len(fan) and row["max_links"] == max(fan)
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        below = sum(x < v for x in fan) / len(fan)
        at_most = sum(x <= v for x in fan) / len(fan)
        assert below <= q + 0.01 and at_most >= q - 0.01


def test_rule_preview_is_reproducible(spark, sf001):
    a = profile_audits.rule_preview_sample(spark, sf001, fraction=0.3, seed=11).collect()
    b = profile_audits.rule_preview_sample(spark, sf001, fraction=0.3, seed=11).collect()
    assert sorted(a) == sorted(b)
    for name in {r["column_name"] for r in a}:
        assert abs(sum(r["share"] for r in a if r["column_name"] == name) - 1.0) < 1e-9


def test_learned_device_type_beats_majority_on_held_out_devices(spark, sf01):
    feats = learned.device_features(spark, sf01).where(F.col("rule_type") != "Other")
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    model = learned.fit_model(train)
    scored = learned.predict(model, test.drop("rule_type")).join(test.select("entity_id", "rule_type"), "entity_id")
    accuracy = scored.agg(F.avg((F.col("predicted_type") == F.col("rule_type")).cast("double"))).first()[0]
    majority = test.groupBy("rule_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > max(0.9, majority)


def test_source_freshness_counts_and_quantiles(spark, sf001, duck):
    con = duck(sf001)
    ages = dict()
    for source, col in (("cmdb_asset", "sys_updated_on"), ("scan_host", "last_scanned"), ("agent_report", "reported_at")):
        ages[source] = [a for (a,) in con.execute(f"""
            SELECT CAST(floor(date_diff('microsecond', max({col}),
                   CAST(strptime((SELECT max(dt) FROM device_inventory), '%Y%m%d') AS TIMESTAMP)) / 86400000000.0) AS BIGINT)
            FROM {source} GROUP BY raw_id""").fetchall()]
    rows = {r["source"]: r for r in profile_audits.source_freshness(spark, sf001).collect()}
    assert set(rows) == set(ages)
    for source, values in ages.items():
        r = rows[source]
        assert r["n_records"] == len(values) and r["max_age_days"] == max(values)
        assert 0 <= r["n_linked"] <= r["n_records"]
        for q, v in ((0.5, r["p50_age_days"]), (0.9, r["p90_age_days"])):
            assert sum(x < v for x in values) / len(values) <= q + 0.01
            assert sum(x <= v for x in values) / len(values) >= q - 0.01


def test_saved_model_predicts_the_same(spark, sf001, scratch):
    path = learned.train_device_type_model(spark, sf001, f"{scratch}/model")
    saved = learned.predict_with_saved_model(spark, sf001, path).select("entity_id", "predicted_type")
    fresh = learned.learned_device_type(spark, sf001).select("entity_id", "predicted_type")
    assert sorted(saved.collect()) == sorted(fresh.collect())
