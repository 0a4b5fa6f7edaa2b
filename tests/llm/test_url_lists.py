import datetime as dt
import random

from pyspark.sql import functions as F

from aircast.llm import url_lists

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_hosts(spark):
    # Made-up addresses.
    urls = {"https://A.Example.com:80/x?y@z": "a.example.com", "http://user:pw@b.example.org.": "b.example.org", "no url": None, "": None,
            None: None, "ftp://[::1]/f": "[::1]", " https://c.example.net#top": "c.example.net"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_lists.host(F.col("url")).alias("h")).collect()
    assert {r.url: r.h for r in rows} == urls


def test_verdicts_equal_a_search_of_all_entries(spark):
    rng = random.Random(6)
    names = ["example.com", "a.example.com", "b.a.example.com", "example.org", "x.example.org"]
    entries = [(rng.choice(names), rng.choice(["block", "allow", "remove"]), DAY(rng.randrange(0, 400, 3))) for _ in range(60)]
    entries += [(None, "block", DAY(1)), ("example.org", "block", None), ("example.org", "unknown", DAY(2))]
    captures = [(i, f"https://{rng.choice(names)}/p{i}", DAY(rng.randrange(420))) for i in range(400)]
    captures += [(400, None, DAY(9)), (401, "https://example.com", None), (402, "https://other.test", DAY(9)), (0, captures[0][1], captures[0][2])]
    rank = {"remove": 0, "allow": 1, "block": 2}

    def kept(url, at):
        if url is None or at is None:
            return True
        labels = url.split("/")[2].split(".")
        for k in range(len(labels)):
            own = [(t, rank[a], a) for d, a, t in entries if d == ".".join(labels[k:]) and t is not None and a in rank and t <= at]
            if own and max(own)[2] != "remove":
                return max(own)[2] != "block"
        return True

    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("domain", F.lit("clash"))
    listed = spark.createDataFrame(entries, "domain string, action string, at timestamp")
    got = url_lists.judged(table, listed).collect()
    assert sorted((r.page_id, r.kept) for r in got) == sorted((i, kept(u, t)) for i, u, t in captures)
    assert url_lists.judged(table.limit(0), listed).count() == 0
    assert all(r.kept for r in url_lists.judged(table, listed.limit(0)).collect())
