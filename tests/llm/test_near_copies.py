"""Pages made from shared blocks: links are found whatever their sizes, and no group is joined by chance."""

from __future__ import annotations

import random

import pytest

from civicseries.llm import near_copies


def pages(seed: int) -> list[str]:
    """Made-up pages: most of ten blocks of words in order, some with words added, dropped or changed."""
    rng = random.Random(seed)
    blocks = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randint(5, 25))] for _ in range(10)]
    out = []
    for _ in range(150):
        words = [w for k in sorted(rng.sample(range(10), rng.randint(6, 9))) for w in blocks[k]]
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(words))
            words[k:k + rng.randrange(2)] = [f"n{rng.randrange(10**6)}"] * rng.randrange(3)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("heads", [0, near_copies.HEADS])
@pytest.mark.parametrize("seed", [1, 2])
def test_pages_of_shared_blocks(spark, monkeypatch, heads, seed):
    monkeypatch.setattr(near_copies, "HEADS", heads)
    texts = pages(seed)
    words = [t.split() for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                one, other = sorted((group[i], group[j]))
                group = [one if g == other else g for g in group]
    assert 20 < len(set(group)) < 130
    got = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), group[k]) for k, s in enumerate(sets)}
