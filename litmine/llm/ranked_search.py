"""Ranked search of many word queries over all documents, with the partial sums that queries share computed once.

A query's score for a document is the sum of a number for each of its words. Queries share many words, so sets of words
that several queries have in common are found first; each set is summed up once per document, and larger sums are put
together from smaller ones. A task keeps only the best documents of each query, and Spark ranks what the tasks kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.words import LETTERS_AND_DIGITS, Words, slices, split_words, utf8
from litmine.session import run_dir

#: About how many queries, and words of queries, are answered in one pass over the documents.
BLOCK_QUERIES, BLOCK_TERMS = 256, 1 << 15
#: Numbers held at once while sums are computed, and rows kept before all but the best are dropped.
_SUMS, _KEPT_ROWS = 1 << 21, 1 << 20


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The k documents with the highest scores above 0 for each query: item_id, rank (from 1), doc_id, score.

    Words are runs of letters and digits, and of any characters beyond ASCII, with A-Z in lower case. A query's word
    that occurs tf times in a document adds w * (10^9 tf div (1000 tf + 20 m)): w, the word's rarity, is
    floor(1000 ln((2N + 2) / (2 df + 1))), and m is 50 plus 50 times the document's length over the average one. A word
    counts once, however often the query has it. Equal scores are ranked by id.

    Null and empty texts have no words: such documents are found by no query and do not count in N, and such queries
    find nothing. Documents without an id take no part; those that repeat an id are ranked one by one. Query rows that
    repeat an id are one query with the words of all of them, and so are rows without one. Empty tables give no rows.
    """
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "queries")
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    asked = queries.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    of_item, of_doc = asked.schema["item_id"].dataType, rows.schema["doc_id"].dataType
    terms = asked.mapInArrow(_terms, T.StructType([T.StructField("item_id", of_item), T.StructField("term", T.LongType())]))
    terms.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).write.parquet(path)
    items = spark.read.parquet(path)
    n_items, n_terms = items.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(1, -(-n_items // BLOCK_QUERIES), -(-n_terms // BLOCK_TERMS))

    schema = T.StructType([T.StructField("item_id", of_item), T.StructField("doc_id", of_doc), T.StructField("score", T.LongType())])
    found = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow().combine_chunks()
        if not len(own):
            continue
        asks = own["terms"].combine_chunks()
        vocabulary = np.unique(asks.flatten().to_numpy())
        counts = rows.select("text").mapInArrow(_count(vocabulary), "term int, documents long, words long").groupBy("term").agg(F.sum("documents"), F.sum("words")).collect()
        n_documents, n_words = next((r[1:] for r in counts if r.term is None), (0, 0))
        if n_words:
            weights = np.zeros(len(vocabulary), np.int64)
            for term, df, _ in (r for r in counts if r.term is not None):
                weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
            held = np.zeros((len(own), len(vocabulary)), bool)
            held[np.repeat(np.arange(len(own)), asks.value_lengths()), np.searchsorted(vocabulary, asks.flatten().to_numpy())] = True
            plan = spark.sparkContext.broadcast((own["item_id"].combine_chunks(), vocabulary, weights, share_sums(held), n_documents, n_words))
            found.append(rows.mapInArrow(_best(plan, k), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def share_sums(held: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Steps that sum up each query's words, shared sums first. held tells for each query which words it has.

    Numbers 0, 1, ... stand for the words, then for the shared sums, and last for the queries. A step is (targets, parts,
    starts): the sum of parts[starts[i]:starts[i + 1]] is targets[i], and all its parts are words or come from steps before.

    Again and again, the two sets with the most in common get a shared sum for it, which replaces that part in both and is
    a set like the others from then on. In the end no two sets have more than one part in common.
    """
    n_queries, n_terms = held.shape
    sets = held.astype(np.float32)
    while True:
        common = np.triu(sets @ sets.T, 1)
        first, second = np.nonzero(common >= 2)
        free, pairs = np.ones(len(sets), bool), []
        for at in np.argsort(-common[first, second], kind="stable"):
            i, j = first[at], second[at]
            if free[i] and free[j]:
                free[[i, j]] = False
                pairs.append((i, j))
        if not pairs:
            break
        one, other = np.array(pairs).T
        shared = sets[one] * sets[other]
        sets[one] -= shared
        sets[other] -= shared
        use = np.zeros((len(sets), len(pairs)), np.float32)
        use[one, np.arange(len(pairs))] = use[other, np.arange(len(pairs))] = 1
        sets = np.block([[sets, use], [shared, np.zeros((len(pairs), len(pairs)), np.float32)]])

    parts = [np.flatnonzero(row) for row in sets]
    numbers = np.append(sets.shape[1] + np.arange(n_queries), n_terms + np.arange(len(sets) - n_queries))
    ready, left, steps = np.arange(sets.shape[1]) < n_terms, np.flatnonzero(sets.any(axis=1)), []
    while len(left):
        now = np.array([ready[parts[i]].all() for i in left])
        chosen, left = left[now], left[~now]
        steps.append((numbers[chosen], np.concatenate([parts[i] for i in chosen]), np.cumsum([0] + [len(parts[i]) for i in chosen[:-1]])))
        ready[numbers[chosen][numbers[chosen] < len(ready)]] = True
    return steps


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(1))
        for i, text in enumerate(texts):
            found = np.unique(split_words([text], LETTERS_AND_DIGITS).hashes.view(np.int64))
            yield pa.record_batch([batch.column(0).take(pa.array(np.full(len(found), i))), pa.array(found)], ["item_id", "term"])


def _occurrences(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word of the vocabulary, and how often it occurs there, in order of texts."""
    hashes = words.hashes.view(np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == hashes)
    text = np.searchsorted(words.first, hit, "right") - 1
    found, times = np.unique(text * len(vocabulary) + at[hit], return_counts=True)
    return found // len(vocabulary), found % len(vocabulary), times


def _count(vocabulary: np.ndarray):
    """Documents with each word and its occurrences; with no word, documents with any word and all occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, occurrences = np.zeros((2, len(vocabulary) + 1), np.int64)
        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts):
                words = split_words(texts[part], LETTERS_AND_DIGITS)
                documents[-1] += np.count_nonzero(np.diff(words.first))
                occurrences[-1] += len(words.hashes)
                _, term, times = _occurrences(words, vocabulary)
                documents[:-1] += np.bincount(term, minlength=len(vocabulary))
                occurrences[:-1] += np.bincount(term, times, len(vocabulary)).astype(np.int64)
        seen = np.flatnonzero(documents)
        yield pa.record_batch([pa.array(seen, pa.int32(), mask=seen == len(vocabulary)), pa.array(documents[seen]), pa.array(occurrences[seen])], ["term", "documents", "words"])

    return count


def _best(plan, k: int):
    """The k best documents of each query among those of a task."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vocabulary, weights, steps, n_documents, n_words = plan.value
        size = 1 + max(int(targets.max()) for targets, _, _ in steps)
        width = max(1, _SUMS // size)
        least, kept = np.ones(len(items), np.int64), []

        def only_best() -> None:
            table = pa.Table.from_batches(kept).sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
            item = table["item"].to_numpy()
            place = np.arange(len(item)) - np.searchsorted(item, item)
            last = place == k - 1
            least[item[last]] = table["score"].to_numpy()[last]
            kept[:] = table.filter(pa.array(place < k)).combine_chunks().to_batches()

        for batch in batches:
            texts, start = utf8(batch.column(1)), 0
            for part in slices(texts):
                words = split_words(texts[part], LETTERS_AND_DIGITS)
                text, term, times = _occurrences(words, vocabulary)
                length = 50 + 50 * np.diff(words.first) * n_documents // n_words
                gains = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
                for low in range(0, len(length), width):
                    own = slice(*np.searchsorted(text, [low, low + width]))
                    sums = np.zeros((size, min(width, len(length) - low)), np.int64)
                    sums[term[own], text[own] - low] = gains[own]
                    for targets, parts, starts in steps:
                        sums[targets] = np.add.reduceat(sums[parts], starts, axis=0)
                    scores = sums[size - len(items) :]
                    item, at = np.nonzero(scores >= least[:, None])
                    kept.append(pa.record_batch([pa.array(item), batch.column(0).take(pa.array(start + low + at)), pa.array(scores[item, at])], ["item", "doc_id", "score"]))
                    if sum(map(len, kept)) > _KEPT_ROWS:
                        only_best()
                start += len(length)
        if kept:
            only_best()
        for rows in kept:
            yield pa.record_batch([items.take(rows.column(0)), rows.column(1), rows.column(2)], ["item_id", "doc_id", "score"])

    return best
