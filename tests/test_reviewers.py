"""Reviewers' standing against a direct solution of the equations."""

import time
from collections import defaultdict

import numpy as np

from forgelens import jobs
from forgelens.operators.reviewers import best_mix
from forgelens.sources.tables import read_table
from tests.conftest import data_dir


def test_scores_equal_a_direct_solution(spark):
    root = data_dir("odd")
    authors = {(p.repo_id, p.pr_number): p.author_username for p in read_table(spark, root, "pull_requests").collect()}
    reviewed = defaultdict(set)
    for r in read_table(spark, root, "reviews").collect():
        author = authors.get((r.repo_id, r.pr_number))
        if author and r.reviewer_username and author != r.reviewer_username:
            reviewed[author, r.reviewer_username].add((r.repo_id, r.pr_number))
    people = sorted({p for pair in reviewed for p in pair})
    place, n = {p: i for i, p in enumerate(people)}, len(people)
    weights = np.zeros((n, n))
    for (author, reviewer), prs in reviewed.items():
        weights[place[author], place[reviewer]] = len(prs)
    total = weights.sum(axis=1, keepdims=True)
    step = np.where(total > 0, weights / np.maximum(total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    start = time.time()
    found = {r.reviewer_username: r for r in jobs.reviewer_rank(spark, root).collect()}
    print("seconds", time.time() - start)
    assert found.keys() == {r for _, r in reviewed} and len(found) > 20
    for name, row in found.items():
        assert abs(row.score / exact[place[name]] - 1) < 1e-6
        assert row.reviewed_prs == sum(len(v) for (_, r), v in reviewed.items() if r == name)
        assert row.authors == sum(r == name for _, r in reviewed)


def test_mixing_scores_saves_most_steps():
    """Steps that shrink at two rates are carried on to their end at once."""
    end, parts = np.array([3.0, 5.0, 2.0]), np.array([[1.0, 2.0, 0.5], [0.3, -1.0, 1.0]])
    scores = [end + 0.85 ** k * parts[0] + 0.6 ** k * parts[1] for k in range(3, -1, -1)]
    moved = np.array([a - b for a, b in zip(scores, scores[1:], strict=False)])
    mix = best_mix(moved @ moved.T)
    assert np.allclose(sum(m * s for m, s in zip(mix, scores, strict=False)), end, atol=1e-6)
