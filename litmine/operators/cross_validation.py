"""Cross-validation of naive Bayes over several vocabularies in one pass over the counted words.

Word counts are kept by fold and class. What a model learns from all folds but one is the sum of the other folds' counts, so
no document is read or counted again for a fold or a setting. The vocabularies of different sizes are beginnings of one ranking,
and a document's scores under all of them are summed up together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out_predictions(records: DataFrame, counts: DataFrame, folds: int, sizes: list[int], max_dfs: list[float], min_df: float) -> DataFrame:
    """(doc_id, label, max_df, vocab_size, prediction): each record's class by the model that its own fold did not teach.

    records is (doc_id, label, fold) with folds numbered from 0, counts is (doc_id, term, n). A model takes the most frequent
    words, ties in their order, whose document frequency in its folds lies between min_df and max_df (from 1 on a number of
    documents, below that a share). It is multinomial naive Bayes with one added to every count; ties go to the first label.
    A record without words of the vocabulary gets the commonest class, and so do all if no word is within the bounds.
    """
    labels = [row.label for row in records.select("label").distinct().orderBy("label").collect()]
    if not labels:
        return records.select("doc_id", "label", F.lit(0.0).alias("max_df"), F.lit(0).alias("vocab_size"), F.col("label").alias("prediction"))
    elsewhere = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda fold: fold != F.col("fold"))).alias("fold")
    by_label = lambda value: F.array(*(F.sum(F.when(F.col("label") == label, value).otherwise(0)) for label in labels))
    summed = lambda name: F.array(*(F.sum(F.col(name)[i]) for i in range(len(labels)))).alias(name)
    total = lambda name: F.aggregate(name, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)

    taught = records.groupBy("fold").agg(by_label(F.lit(1)).alias("rows")).select(elsewhere, "rows").groupBy("fold").agg(summed("rows")).withColumn("n", total("rows"))
    words = counts.join(records, "doc_id").groupBy("fold", "term").agg(by_label(F.col("n")).alias("tf"), F.count("*").alias("df"))
    words = words.select(elsewhere, "term", "tf", "df").groupBy("fold", "term").agg(summed("tf"), F.sum("df").alias("df"))

    high = F.explode(F.array(*map(F.lit, max_dfs))).alias("max_df")
    bound = lambda limit: F.when(limit >= 1, limit).otherwise(limit * F.col("n"))
    within = F.col("df").between(bound(F.lit(min_df)), bound(F.col("max_df")))
    order = Window.partitionBy("fold", "max_df").orderBy(total("tf").desc(), "term")
    vocab = words.join(taught.select("fold", "n"), "fold").select("*", high).where(within).withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(sizes))

    inside = lambda size, value: F.sum(F.when(F.col("place") <= size, value).otherwise(0))
    totals = [F.array(*(inside(size, F.col("tf")[i]) for i in range(len(labels)))).alias(f"total_{size}") for size in sizes]
    models = taught.select("fold", "rows", "n", high).join(vocab.groupBy("fold", "max_df").agg(*totals, *(inside(size, F.lit(1)).alias(f"words_{size}") for size in sizes)), ["fold", "max_df"], "left")

    told = counts.join(records.select("doc_id", "fold"), "doc_id").join(vocab.select("fold", "max_df", "term", "place", "tf"), ["fold", "term"])
    gains = [F.array(*(inside(size, F.col("n") * F.log(F.col("tf")[i] + 1)) for i in range(len(labels)))).alias(f"gain_{size}") for size in sizes]
    scored = told.groupBy("doc_id", "max_df").agg(*gains, *(inside(size, F.col("n")).alias(f"known_{size}") for size in sizes))

    rows = records.join(models, "fold").join(scored, ["doc_id", "max_df"], "left")
    best = F.explode(F.array(*(F.struct(F.lit(size).alias("vocab_size"), _likeliest(labels, size).alias("prediction")) for size in sizes)))
    return rows.select("doc_id", "label", "max_df", best.alias("best")).select("doc_id", "label", "max_df", "best.*")


def _likeliest(labels: list[str], size: int) -> Column:
    """The first label of the highest score among those that the model has seen."""
    n_seen = F.size(F.filter("rows", lambda n: n > 0))
    scores = []
    for i, label in enumerate(labels):
        prior = F.log((F.col("rows")[i] + 1) / (F.col("n") + n_seen))
        words = F.col(f"gain_{size}")[i] - F.col(f"known_{size}") * F.log(F.col(f"total_{size}")[i] + F.col(f"words_{size}"))
        scores.append(F.when(F.col("rows")[i] > 0, F.struct((prior + F.coalesce(words, F.lit(0.0))).alias("score"), F.lit(-i).alias("first"), F.lit(label).alias("label"))))
    return F.array_max(F.array(*scores))["label"]
