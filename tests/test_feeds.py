"""Remote feeds: every planned request is answered once, however often a collection stops."""

import os
from collections import Counter

import pytest

from agrolens.streaming import feeds


@pytest.fixture()
def service(out):
    """A made-up service that logs its calls: one status per address, and none for those that time out."""
    log = f"{out}/calls"

    def transport(url):
        with open(log, "a") as f:
            f.write(url + "\n")
        if url == "u3":
            raise TimeoutError(url)
        return (404, None, None) if url == "u4" else (200, b"answer " + url.encode(), None)

    return transport, lambda: Counter(open(log).read().split()) if os.path.exists(log) else Counter()


def requests(spark, numbers):
    return spark.createDataFrame([(f"p{i}", f"u{i}", i) for i in numbers], "path string, url string, number int")


def rows(df):
    return sorted((r.path, r.number, r.status, r.body and bytes(r.body), r.error) for r in df.collect())


def test_stopped_collections_go_on_without_repeating_calls(spark, out, service, monkeypatch):
    transport, calls = service
    plan, answers = f"{out}/plan", f"{out}/answers"
    feeds.plan_requests(requests(spark, range(6)), plan, per_file=1)
    fetch, batches = feeds.fetch_payloads, []

    def failing(*args, **kwargs):  # the third step of the first run fails
        batches.append(1)
        if len(batches) == 3:
            raise RuntimeError("stopped")
        return fetch(*args, **kwargs)

    monkeypatch.setattr(feeds, "fetch_payloads", failing)
    with pytest.raises(Exception, match="stopped"):
        feeds.collect_feed(spark, plan, transport, answers, f"{out}/checkpoint", max_files=1)
    assert 0 < sum(calls().values()) < 6
    rest = rows(feeds.read_feed(spark, plan, transport, answers))  # these answers are not stored
    so_far = calls()
    assert len(rest) == 6 and set(so_far.values()) == {1}
    feeds.collect_feed(spark, plan, transport, answers, f"{out}/checkpoint", max_files=2)
    feeds.plan_requests(requests(spark, range(3, 9)), plan)
    feeds.collect_feed(spark, plan, transport, answers, f"{out}/checkpoint")
    done = calls()
    feeds.collect_feed(spark, plan, transport, answers, f"{out}/new-checkpoint")  # progress was lost, answers were not
    stored = rows(spark.read.parquet(answers))
    assert rows(feeds.read_feed(spark, plan, transport, answers)) == stored and calls() == done
    assert stored == rows(feeds.read_feed(spark, plan, transport))
    assert [r[0] for r in stored] == [f"p{i}" for i in range(9)]
    assert stored[2:5] == [("p2", 2, 200, b"answer u2", None), ("p3", 3, None, None, "TimeoutError"), ("p4", 4, 404, None, None)]


def test_an_empty_plan_gives_an_empty_feed(spark, out, service):
    transport, calls = service
    feeds.plan_requests(requests(spark, [1]).limit(0), f"{out}/plan")
    feeds.collect_feed(spark, f"{out}/plan", transport, f"{out}/answers", f"{out}/checkpoint")
    assert rows(feeds.read_feed(spark, f"{out}/plan", transport, f"{out}/answers")) == [] and not calls()
