"""Properties: claims equal the serial rule; keys do not depend on partitioning."""

import random

import pytest

from tickerlake.operators import loading
from tickerlake.operators.ids import with_rank


def serial_claims(candidates, cap):
    """Holders in priority order walk their candidates; take unless the url is taken; stop at cap."""
    taken, out = set(), set()
    by_holder = {}
    for holder, prio, order, url in candidates:
        by_holder.setdefault((prio, holder), []).append((order, url))
    for (prio, holder), items in sorted(by_holder.items()):
        takes = 0
        for order, url in sorted(items):
            if cap is not None and takes >= cap:
                break
            if url is not None and url in taken:
                continue
            if url is not None:
                taken.add(url)
            takes += 1
            out.add((holder, order))
    return out


def random_case(seed):
    rng = random.Random(seed)
    n_holders, n_urls = rng.randint(1, 6), rng.randint(1, 8)
    priorities = rng.sample(range(100), n_holders)  # one distinct priority per holder
    rows = []
    for h in range(n_holders):
        for order in range(rng.randint(0, 9)):
            url = None if rng.random() < 0.15 else f"u{rng.randrange(n_urls)}"
            rows.append((f"T{h}", priorities[h], order, url))
    return rows


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("cap", [1, 2, None])
def test_claims_equal_serial_rule(spark, seed, cap):
    case = random_case(seed)
    if not case:
        return
    df = spark.createDataFrame(case, "ticker string, ticker_ord bigint, pos int, url string").selectExpr("*", "1 AS page")
    got = {(r.ticker, r.pos) for r in loading.claim_articles(df, cap).collect()}
    assert got == serial_claims(case, cap)


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    first = {(r.a, r.b, r.c): r.rank for r in with_rank(df.repartition(3), ["a", "b", "c"]).collect()}
    second = {(r.a, r.b, r.c): r.rank for r in with_rank(df.repartition(11), ["a", "b", "c"]).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, 501))
    assert [first[k] for k in sorted(first)] == list(range(1, 501))
