"""Table manifests, page verdicts and centroid clusters against plain Python versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import centroid_clusters, dataset_manifest, host_trust
from storelens.llm.host_trust import Rule


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of digests and, for each, the siblings before and after it at every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            paths[i].append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
        places = [at // 3 for at in places]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected_proofs(rows):
    """(id, leaf, subroot, root, proof, folded) by the definition, one group after another."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    climbed = {g: climb([r[2] for r in members]) for g, members in groups.items()}
    root, outer = climb([subroot for subroot, _ in climbed.values()])
    for (group, members), above in zip(groups.items(), outer):
        subroot, paths = climbed[group]
        for (id_, _, leaf, received), path in zip(members, paths):
            node = received
            for before, after in path + above:
                node = sha(before + node + after)
            yield id_, leaf, subroot, root, sha("".join(b + a for b, a in path + above)), node, node == root


def check_proofs(spark, rows):
    table = spark.createDataFrame(rows, "id bigint, source string, leaf string, received string")
    found = dataset_manifest.prove_rows(table.repartition(5), "id", "source", F.col("leaf"), F.col("received"))
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found.collect()) == order(expected_proofs(rows))


def test_proofs_follow_the_definition(spark):
    # One group over several superblocks, small ones, a NULL and an empty group, repeated and NULL ids.
    rows = []
    for source, count in (("big", 2200), (None, 4), ("", 1), ("é", 3), ("zz", 730), ("b", 729)):
        for i in range(count):
            leaf = sha(f"{source}{i}")
            rows.append((2**60 + i, source, leaf, leaf if i % 3 else sha("changed")))
    rows += [rows[0], rows[0], (None, "b", sha("x"), sha("x")), (2**60 + 1, "big", sha("other"), sha("other"))]
    check_proofs(spark, rows)


def test_proofs_of_one_and_no_row(spark):
    check_proofs(spark, [(1, "a", sha("1"), sha("1"))])
    empty = spark.createDataFrame([], "id bigint, source string, leaf string, received string")
    assert dataset_manifest.prove_rows(empty, "id", "source", F.col("leaf"), F.col("received")).collect() == []


def test_row_digest_tells_null_from_text(spark):
    table = spark.createDataFrame([(7, None, "é\n")], "a int, b string, c string")
    digest = dataset_manifest.row_digest([F.col(c) for c in "abc"])
    assert table.select(digest).first()[0] == sha("1:7-3:é\n")


RULES = [Rule("allow", "org"), Rule("block", "bad.org", "/x/"), Rule("block", "spam.com")]


def test_rules_and_addresses(spark):
    pages = [(1, "HTTPS://A.Bad.ORG/x/1?q", None, "a.bad.org", "/x/1", "bad.org/x/", "block"),
             (2, "http://bad.org/X/", None, "bad.org", "/X/", "org/", "allow"),
             (3, "http://notbad.org?x=/x/", None, "notbad.org", "", None, "allow"),
             (4, "no address", "", "", "", None, "allow"), (5, None, None, "", "", None, "allow"),
             (5, None, None, "", "", None, "allow"), (6, "a\nb://borg/#/x", None, "borg", "/", None, "allow")]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id int, url string, html string").withColumn("host", F.lit("x"))
    found = host_trust.judge_pages(table, RULES)
    assert sorted(map(tuple, found.select("id", "host", "path", "rule", "verdict").collect()), key=repr) == sorted(
        ((p[0], *p[3:]) for p in pages), key=repr)
    assert host_trust.judge_pages(table.limit(0), RULES).collect() == []


def test_links_decide_about_hosts_without_a_rule(spark):
    link = lambda *hosts: "".join(f"<a href='http://{h}/p'>x</a> <a href=/own>y</a>" for h in hosts)
    pages = [(1, "http://good.org/a", link("friend.net", "FRIEND.net")), (2, "http://friend.net/", link("second.net")),
             (3, "http://farm.net/", link("spam.com", "second.net")), (4, "http://farm2.net/", '<img src="//farm.net/i">'),
             (5, "http://spam.com/", link("friend.net")), (6, "http://second.net/", None), (7, "http://alone.net/", link("alone.net"))]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {row["host"]: row["verdict"] for row in host_trust.judge_pages(table, RULES).collect()}
    assert found == {"good.org": "allow", "friend.net": "allow", "farm.net": "block", "farm2.net": "block",
                     "spam.com": "block", "second.net": "allow", "alone.net": "allow"}


def test_propagation_equals_dense_iteration(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(12), rng.randrange(12)): rng.randrange(1, 5) for _ in range(40)}
    edges = {k: n for k, n in edges.items() if k[0] != k[1]}
    seeds = {0: (0.5, 0.0), 1: (0.5, 0.0), 5: (0.0, 1.0)}
    links = np.zeros((12, 12))
    for (a, b), n in edges.items():
        links[a, b] = n
    forward = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    back = (links / np.maximum(links.sum(axis=0), 1)).T
    start = np.array([seeds.get(i, (0, 0)) for i in range(12)], float) * 0.15
    trust = np.linalg.solve(np.eye(12) - 0.85 * forward.T, start[:, 0])
    distrust = np.linalg.solve(np.eye(12) - 0.85 * back.T, start[:, 1])
    found = host_trust.propagate(
        spark.createDataFrame([(str(a), str(b), n) for (a, b), n in edges.items()], "source string, target string, pages bigint"),
        spark.createDataFrame([(str(i), *s) for i, s in seeds.items()], "host string, trust double, distrust double"), tolerance=1e-4)
    found = {int(row["host"]): (row["trust"], row["distrust"]) for row in found.collect()}
    for i in range(12):
        assert np.allclose(found.get(i, (0, 0)), (trust[i], distrust[i]), atol=1e-4)


def plain_clusters(vectors, clusters, rounds, scale):
    """Lloyd's rounds on every component, in Python integers."""
    points = {i: [int(np.floor(x * scale)) for x in v] for i, v in vectors}
    order = sorted(points, key=lambda i: sha(f"1:{i}"))[:clusters]
    centroids = [points[i] for i in order]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for p in points.values():
            members.setdefault(near(p)[1], []).append(p)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {i: (near(p)[1], near(p)[0], centroids[near(p)[1]]) for i, p in points.items()}


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(400)]
    vectors += [(i, vectors[0][1]) for i in range(400, 450)]
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, 2.0, None, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("-inf")] * 5)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").repartition(3)
    found = centroid_clusters.cluster_vectors(table, clusters=7, dimensions=5, scale=16).collect()
    expected = plain_clusters(vectors, 7, 3, 16)
    assert {r["id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    for r in found:
        assert r["inertia"] == sum(d for _, d, _ in expected.values())
        assert r["cluster_inertia"] == sum(d for k, d, _ in expected.values() if k == r["cluster"])
    assert len(centroid_clusters.cluster_vectors(table.where("vec_id < 3"), dimensions=5).collect()) == 3
    assert centroid_clusters.cluster_vectors(table.limit(0), dimensions=5).collect() == []
