"""Linked names and repositories, and renewed reports, against plain-Python rules."""

from collections import defaultdict

from forgelens import jobs
from forgelens.functions.components import connected_components
from forgelens.operators.relations import contributor_identities, fork_families
from forgelens.plans.snapshot import current
from forgelens.sources.tables import read_table, table_path
from tests.conftest import data_dir


def groups(nodes, linked):
    """The smallest member of each node's group, and the group's size."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for members in linked:
        for other in members:
            a, b = sorted((top(members[0]), top(other)))
            root[b] = a
    sizes = defaultdict(int)
    for n in nodes:
        sizes[top(n)] += 1
    return {n: (top(n), sizes[top(n)]) for n in nodes}


def test_components_of_separate_groups(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (8, 9), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8}


def test_names_of_one_person(spark):
    # made-up authors and addresses for the test
    commits = spark.createDataFrame([
        (1, "a", "zoe", "z@x.org"), (1, "a", "zoe", "z@x.org"), (2, "a", "zoe", None), (1, "b", "Zoe B", " Z@X.org "),
        (1, "c", "Zoe B", "b@x.org"), (1, "d", "amy", "b@x.org"), (1, "e", "bob", ""), (1, "f", "eve", " "),
        (1, "g", None, "z@x.org"), (1, "h", "", "z@x.org"), *((3, str(i), f"n{i}", "no@reply") for i in range(6)),
    ], "repo_id long, sha string, author_username string, author_email string")
    out = {r.author_username: tuple(r)[1:] for r in contributor_identities(commits).collect()}
    assert out == {"zoe": ("Zoe B", 3, 2), "Zoe B": ("Zoe B", 3, 2), "amy": ("Zoe B", 3, 1), "bob": ("bob", 1, 1),
                   "eve": ("eve", 1, 1), **{f"n{i}": (f"n{i}", 1, 1) for i in range(6)}}
    assert {r.person for r in contributor_identities(commits, max_names=6).collect()} == {"Zoe B", "bob", "eve", "n0"}
    assert contributor_identities(commits.limit(0)).count() == 0


def test_repositories_of_one_origin(spark):
    repositories = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "repo_id long")
    commits = spark.createDataFrame([
        (3, "a"), (3, "a"), (2, "a"), (2, "b"), (1, "b"), (1, "c"), (4, "d"), (4, ""), (3, ""), (4, "B"), (9, "d"),
        (None, "d"), (4, None), (3, None)], "repo_id long, sha string")
    out = {r.repo_id: tuple(r)[1:] for r in fork_families(repositories, commits).collect()}
    assert out == {1: (1, 3, 2, 1), 2: (1, 3, 2, 2), 3: (1, 3, 1, 1), 4: (4, 1, 2, 0), 5: (5, 1, 0, 0)}


def test_stored_tables_by_brute_force(spark):
    root = data_dir("odd")
    rows = jobs.contributor_identities(spark, root).collect()
    names, addresses, holders = set(), defaultdict(set), defaultdict(set)
    repositories = {r.repo_id for r in read_table(spark, root, "repositories").collect()}
    for c in read_table(spark, root, "commits").collect():
        if c.author_username:
            names.add(c.author_username)
            if (c.author_email or "").strip():
                addresses[c.author_email.strip().lower()].add(c.author_username)
        if c.sha and c.repo_id in repositories:
            holders[c.sha].add(c.repo_id)
    want = groups(names, [sorted(v) for v in addresses.values() if len(v) <= 5])
    assert len(rows) == len(names) and {r.author_username: (r.person, r.name_count) for r in rows} == want
    families = {r.repo_id: (r.family_id, r.family_size) for r in jobs.fork_families(spark, root).collect()}
    assert families == groups(repositories, [sorted(v) for v in holders.values()])


def test_refreshed_reports(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "first")
    got = {r.full_name: r for r in jobs.refresh_health_reports(spark, root, out_dir=out).collect()}
    run = current(spark, out)

    def verdicts(folder):
        names = read_table(spark, folder, "repositories").select("repo_id", "full_name")
        return {r.full_name: (r.overall, r.verdict)
                for r in jobs.health_verdict(spark, folder).join(names, "repo_id").collect()}
    before, after = verdicts(root), verdicts(run)
    assert got and all((r.overall_after, r.verdict_after) == after[n] for n, r in got.items())
    assert all((r.overall_before, r.verdict_before) == before.get(n, (None, None)) and r.is_new == (n not in before)
               for n, r in got.items())
    reports = {r.full_name: (r.overall, r.verdict) for r in spark.read.parquet(table_path(run, "health_reports")).collect()}
    assert reports == {n: after[n] if n in got else before[n] for n in after}

    read_table(spark, root, "api_pages").write.parquet(table_path(run, "api_pages"))
    again = jobs.refresh_health_reports(spark, run, out_dir=str(tmp_path / "second")).collect()
    assert len(again) == len(got)
    assert all(not r.is_new and (r.overall_before, r.verdict_before) == (r.overall_after, r.verdict_after) for r in again)
