"""Ranked search, URL verdicts and vector codes on small tables built here, odd rows included, against plain Python versions."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.llm import queries
from litmine.llm.ranked_search import rank_documents, share_sums
from litmine.llm.url_filter import judge_urls, split_name
from litmine.llm.vector_codes import compress_vectors, nearest, reassign

RNG = np.random.default_rng(8)
VOCABULARY = ["".join(RNG.choice(list("abcdeilmnorstu"), RNG.integers(2, 9))) for _ in range(150)] + ["ß", "中文", "Éa"]


def prose(n, seed):
    draw = np.random.default_rng(seed)
    return " ".join(VOCABULARY[min(152, int(draw.exponential(25)))].capitalize() for _ in range(n))


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(documents, items, k):
    """Every item's best documents by plain counting."""
    own = {i: collections.Counter(words(text)) for i, text in documents if words(text)}
    n, total = len(own), sum(c.total() for c in own.values())
    df = collections.Counter(w for c in own.values() for w in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(words(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, count in own.items():
            m = 50 + 50 * count.total() * n // total
            gains = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 20 * m)) for w in terms)
            scores.append((-sum(gains), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found, key=str)


def test_ranked_search_matches_plain_counting(spark, monkeypatch):
    texts = [prose(30 + s, s) for s in range(60)] + [prose(31, 1)] * 9 + [None, "", "...", "lone", prose(20_000, 70)]
    items = [(i, prose(20, 100 + i // 2) + " " + prose(5, i)) for i in range(12)] + [(3, "lone word"), (50, None), (51, " - "), (52, "nowhere9"), (None, prose(4, 5))]
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = ranked(list(enumerate(texts)), items, 7)
    assert sorted(map(tuple, rank_documents(documents, asked, 7).collect()), key=str) == expected
    for name, value in {"BLOCK_QUERIES": 4, "_SUMS": 2000, "_KEPT_ROWS": 50}.items():
        monkeypatch.setattr(f"litmine.llm.ranked_search.{name}", value)
    assert sorted(map(tuple, rank_documents(documents, asked, 7).collect()), key=str) == expected
    assert rank_documents(documents.limit(0), asked).count() == rank_documents(documents, asked.limit(0)).count() == 0


def test_shared_sums_add_up_to_every_query():
    held = np.random.default_rng(1).random((40, 30)) < np.linspace(0.1, 0.9, 30)
    held[:, 0] = True
    held[7] = held[8]
    steps = share_sums(held)
    sums = np.zeros((1 + max(t.max() for t, _, _ in steps), 5), np.int64)
    sums[:30] = gains = np.random.default_rng(2).integers(0, 1000, (30, 5))
    for targets, parts, starts in steps:
        sums[targets] = np.add.reduceat(sums[parts], starts, axis=0)
    assert np.array_equal(sums[-40:], held.astype(int) @ gains)
    assert sum(len(parts) - len(targets) for targets, parts, _ in steps) < 0.7 * (held.sum() - 40), "fewer additions than one query at a time"


def test_names_are_split_into_likely_words():
    counts = {"cheap": 50, "pills": 30, "pill": 40, "s": 20, "a": 300}
    known = lambda name: {(i, j): counts[name[i:j]] for i in range(len(name)) for j in range(i, len(name) + 1) if name[i:j] in counts}
    split = lambda name: split_name(name, known(name), 1000)
    assert split("cheappills") == ["cheap", "pills"] and split("cheapxyz") == ["cheap", "xyz"] and split("") == []
    assert split("a" * 64) == ["a" * 64]


def test_url_rules_and_words(spark):
    """Made-up addresses: shops that sell pills are blocked under .net, and news are allowed under .com."""
    html = "<p>cheap pills daily news cheap pills daily news good news</p><script>var cheappills = 1</script>"
    told = [(f"http://Cheappills{i % 3}.net/es/{i}", html) for i in range(20)] + [(f"https://dailynews.com/world/{i}?q=/es/", html) for i in range(30)]
    new = [("http://pillscheap.org/x", "block"), ("https://goodnews.org/world/7#top", "allow"), (None, "allow"), ("no address", "allow"), ("http://", "allow"), ("http://" + "pills" * 5000 + ".org", "allow")]
    rules = [("http://A.Example.com/en/1", "example.com/en/", "block"), ("http://www.example.com/en/", "www.example.com/en/", "allow"), ("x://notexample.com/en/", "com/", "allow"), ("http://example.com", None, "allow"), ("http://x.NET/es/", "net/es/", "block")]
    rows = [*told, *((url, html) for url, _ in new), *((url, None) for url, _, _ in rules)]
    pages = spark.createDataFrame([(i, *row, "kept") for i, row in enumerate(rows)], "page_id long, url string, html string, likelier string").withColumn("rule", F.lit(1))
    found = sorted(judge_urls(pages, queries.URL_RULES).collect())
    assert [r.page_id for r in found] == list(range(len(rows))) and {r.likelier for r in found} == {"kept"}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("cheappills0.net", "/es/0", "net/es/", "block")
    assert (found[20].host, found[20].path, found[20].rule) == ("dailynews.com", "/world/0", "com/")
    assert [(r.rule, r.verdict) for r in found[50:55]] == [(None, verdict) for _, verdict in new[:5]]
    assert [(r.host, r.path) for r in found[52:55]] == [("", "")] * 3
    assert [(r.rule, r.verdict) for r in found[56:]] == [(rule, verdict) for _, rule, verdict in rules]
    assert judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def coded(vectors, entries, rounds, parts=16):
    """Codes and codebooks by comparing every part with every entry in every round."""
    whole = np.floor(256 * np.array(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]):
            if not last and (code[:, p] == e).any():
                books[p, e] = np.floor_divide(whole[code[:, p] == e, p].sum(axis=0), (code[:, p] == e).sum())
    return code, distance.min(axis=2).sum(axis=1), books


def test_vector_codes_match_full_comparison(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(0, 0.02, (300, 32)).astype(np.float32)
    vectors[100:150] = vectors[3]
    odd = [None, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0], []]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(5)
    for entries, rounds in ((64, 2), (9, 5)):
        code, error, books = coded(vectors, entries, rounds)
        found, made = compress_vectors(table, entries=entries, rounds=rounds)
        found = sorted(found.collect(), key=lambda r: r.vec_id)
        assert [(list(r.code), r.error) for r in found] == list(zip(code.tolist(), error.tolist())) and np.array_equal(np.array(made), books)

    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    code, error, books = coded(vectors, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    for r in queries.vector_codes(spark, str(tmp_path)).collect():
        same = sum(int(e) for i, e in enumerate(error) if (i % 3 or None) == (r.vec_id % 3 or None))
        assert tuple(r) == (r.vec_id, bytes(code[r.vec_id].tolist()).hex(), error[r.vec_id], same, digest)
    assert compress_vectors(table.limit(0))[0].count() == 0
    assert compress_vectors(table.where("vec_id < 5"))[0].count() == 5


@pytest.mark.parametrize("seed", range(5))
def test_only_moved_entries_are_compared_again(seed):
    draw = np.random.default_rng(seed)
    part, book = draw.integers(0, 4, (200, 3)), draw.integers(0, 4, (12, 3))
    code, distance = nearest(part, book)
    moved = draw.random(12) < 0.4
    book[moved] = draw.integers(0, 4, (moved.sum(), 3))
    for again, whole in zip(reassign(part, book, moved, code, distance), nearest(part, book)):
        assert np.array_equal(again, whole)
