"""Reply threads on small made-up answer graphs, against a walk up from every post."""

import random

import pytest

from postpulse.operators.threads import thread_roots


def _walk(answers: dict[int, int | None]) -> set[tuple[int, int, int]]:
    """Root and depth of each reply by following answers one by one."""
    answers = {a: b for a, b in answers.items() if b is not None and a != b}
    out = set()
    for post in answers:
        path, at = [post], answers[post]
        while at in answers and at not in path:
            path.append(at)
            at = answers[at]
        root = min(path[path.index(at):]) if at in path else at
        if root != post:
            out.add((post, root, path.index(root) if root in path else len(path)))
    return out


CHAIN = {i: i - 1 for i in range(2, 70)} | {1: None}
CASES = {
    "none": {1: None, 2: 2},
    "chain": CHAIN,
    "missing root": {1: 900, 2: 1, 3: 1},
    "pair": {5: 6, 6: 5},
    "circle with tails": {1: 2, 2: 3, 3: 1, 4: 2, 5: 4, 6: 5, 7: 3, 8: None, 9: 8},
    "long chain and circles": CHAIN | {100: 101, 101: 102, 102: 100, 103: 102, 200: 201, 201: 200},
    "chain into a circle": CHAIN | {1: 3},
    "random": {i: random.Random(i).choice([None, *range(1, 121)]) for i in range(1, 121)},
}


@pytest.mark.parametrize("name", CASES)
def test_roots_and_depths(spark, name):
    rows = spark.createDataFrame(list(CASES[name].items()), "post_id long, answered long")
    got = thread_roots(rows).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _walk(CASES[name])
