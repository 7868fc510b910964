"""Latent Dirichlet Allocation on count vectors with Spark MLlib, and its outputs as tables.

Training uses `pyspark.ml.clustering.LDA` (expectation-maximisation or online
variational Bayes).  Count vectors arrive in long form (doc_id, term_id, n)
and are packed into one sparse vector per document; a document holds at most
one entry per vocabulary term, so each packed row is bounded by the
vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, DistributedLDAModel, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.operators import em_topics
from litmine.operators.vocabulary import term_lookup
from litmine.session import run_dir

ALGORITHMS = ("em", "online")
AUTO = -1.0  # a prior of -1 lets the optimizer choose it
MIN_PARTITIONS, DOCS_A_PARTITION, ENTRIES_A_PARTITION = 8, 10_000, 4_000_000  # of packed vectors
DRIVER_TERMS = 100_000  # longest vocabulary whose topic weights pass through Spark's driver


@dataclass(frozen=True)
class LdaSettings:
    """Training options; -1 (or None) priors are chosen by the optimizer."""

    k: int = 20
    max_iterations: int = 10
    algorithm: str = "em"
    doc_concentration: float | None = None
    topic_concentration: float | None = None
    seed: int = 42
    checkpoint_interval: int | None = None
    learning_offset: float = 1024.0
    learning_decay: float = 0.51

    def validated(self) -> "LdaSettings":
        """Check the options before any data is touched."""
        algorithm = self.algorithm.lower()
        if algorithm not in ALGORITHMS:
            raise ValueError(f"algorithm must be em or online, not {self.algorithm!r}")
        if self.k < 2:
            raise ValueError("k must be at least 2")
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")
        for name, value in (("doc_concentration", self.doc_concentration), ("topic_concentration", self.topic_concentration)):
            if not prior_is_valid(algorithm, value):
                raise ValueError(f"{name}={value} is not valid for {algorithm}: use -1, " + ("a value above 1" if algorithm == "em" else "a value of at least 0"))
        if self.checkpoint_interval is not None and self.checkpoint_interval < 1 and self.checkpoint_interval != -1:
            raise ValueError("checkpoint_interval must be at least 1")
        return LdaSettings(**{**self.__dict__, "algorithm": algorithm})


def prior_is_valid(algorithm: str, value: float | None) -> bool:
    """-1 (automatic) or a value the optimizer accepts: above 1 for em, at least 0 for online."""
    if value is None or value == AUTO:
        return True
    return value > 1 if algorithm == "em" else value >= 0


def _is_auto(value: float | None) -> bool:
    return value is None or value == AUTO


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A sparse MLlib vector, made inside the JVM from the fields that it is stored in."""
    none = F.array().cast("array<int>")
    stored = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), F.coalesce(indices, none).alias("indices"), F.coalesce(values, none.cast("array<double>")).alias("values"))
    return F.from_json(F.to_json(F.struct(stored.alias("vector"))), T.StructType([T.StructField("vector", VectorUDT())]))["vector"]


def pack_vectors(doc_ids: DataFrame, vectors: DataFrame, vocab_size: int, n_docs: int, n_entries: int | None = None) -> DataFrame:
    """(doc_id, features, n_terms) for every document; all-zero vectors for those without terms.

    Entries are gathered per document, at most one per vocabulary term.  Rows are
    hash-partitioned and sorted by doc_id, into a number of partitions that follows
    from n_docs and n_entries alone, so that a seeded fit sees the same partitioning
    and order every time and on every cluster.  Every partition costs a fit a table of
    terms and topics, so short documents share one in greater numbers.
    """
    entries = vectors.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("e"))
    entries = entries.select(
        "doc_id",
        F.transform("e", lambda x: x["term_id"]).alias("idx"),
        F.transform("e", lambda x: x["n"].cast("double")).alias("val"),
    )
    packed = doc_ids.join(entries, "doc_id", "left").select(
        "doc_id",
        _sparse_vector(vocab_size, F.col("idx"), F.col("val")).alias("features"),
        F.coalesce(F.size("idx"), F.lit(0)).alias("n_terms"),
    )
    partitions = -(-n_docs // DOCS_A_PARTITION)
    if n_entries is not None:
        partitions = min(partitions, -(-(n_entries + n_docs) // ENTRIES_A_PARTITION))
    partitions = max(MIN_PARTITIONS, partitions)
    return packed.repartition(partitions, "doc_id").sortWithinPartitions("doc_id").persist(StorageLevel.MEMORY_AND_DISK)


def train(features: DataFrame, settings: LdaSettings, n_docs: int, checkpoint_dir: str | None = None) -> LDAModel:
    """Fit LDA on (doc_id, features).

    Checkpoints are written only when `checkpoint_dir` is given; the folder is
    set on the Spark context for the fit and the previous one restored after.
    Expectation-maximisation over at most DRIVER_TERMS terms is done in passes
    over the vectors, over more by MLlib's graph.
    """
    s = settings.validated()
    lda = LDA(k=s.k, maxIter=s.max_iterations, optimizer=s.algorithm, seed=s.seed, featuresCol="features")
    if not _is_auto(s.doc_concentration):
        lda.setDocConcentration([float(s.doc_concentration)])
    if not _is_auto(s.topic_concentration):
        lda.setTopicConcentration(float(s.topic_concentration))
    if s.algorithm == "online":
        lda.setSubsamplingRate(min(1.0, 0.05 + 1.0 / max(n_docs, 1)))
        lda.setOptimizeDocConcentration(False)
        lda.setLearningOffset(s.learning_offset)
        lda.setLearningDecay(s.learning_decay)
    sc = features.sparkSession.sparkContext
    previous = sc.getCheckpointDir()
    if checkpoint_dir:
        lda.setCheckpointInterval(s.checkpoint_interval or 10)
        lda.setKeepLastCheckpoint(True)
        sc.setCheckpointDir(checkpoint_dir)
    else:
        lda.setCheckpointInterval(-1)
    try:
        if s.algorithm == "em" and features.select("features").first().features.size <= DRIVER_TERMS:
            priors = [None if _is_auto(prior) else float(prior) for prior in (s.doc_concentration, s.topic_concentration)]
            return em_topics.fit(features, s.k, s.max_iterations, *priors, s.seed, lda.getCheckpointInterval() if checkpoint_dir else None)
        return lda.fit(features)
    finally:
        if checkpoint_dir and previous:
            sc.setCheckpointDir(previous)


def stored_counts(model: DistributedLDAModel) -> DataFrame:
    """(topic, term_id, expected_count) from the model as MLlib stores it, a row for each term, never gathered in one place."""
    spark = SparkSession.active()
    path = run_dir(spark, "em_model")
    model.write().save(path)
    terms = spark.read.parquet(f"{path}/oldModel/data/topicCounts").where("id < 0")  # documents have numbers from 0 on
    counts = F.posexplode(vector_to_array("topicWeights")).alias("topic", "expected_count")
    return terms.select((-F.col("id") - 1).cast("int").alias("term_id"), counts).select("topic", "term_id", "expected_count")


def completion_score(model: LDAModel, seen: DataFrame, rest: DataFrame, k: int) -> float | None:
    """Mean log-likelihood of the words in rest (doc_id, term_id, n), given each document's topics inferred from seen."""
    mixtures = document_mixtures(model, seen, k).select("doc_id", "mixture")
    by_topic = F.array_sort(F.collect_list(F.struct("topic", "weight")))
    words = topic_weights(model).groupBy("term_id").agg(by_topic.alias("topics"))
    chance = F.aggregate(F.zip_with("mixture", "topics.weight", lambda share, weight: share * weight), F.lit(0.0), lambda total, x: total + x)
    told = rest.join(mixtures, "doc_id").join(words, "term_id").select("n", F.log(chance).alias("score"))
    return told.agg(F.sum(F.col("n") * F.col("score")) / F.sum("n")).first()[0]


def topic_weights(model: LDAModel) -> DataFrame:
    """(topic, term_id, weight): every term's weight in every topic, summing to 1 per topic.

    Taken from MLlib's `describeTopics` over the whole vocabulary, so the table
    is built on the JVM; a vocabulary of more than DRIVER_TERMS is read from the
    stored model instead.  For expectation-maximisation a weight is the term's
    expected count over the topic's total, for online the variational
    parameter over its total.
    """
    if isinstance(model, DistributedLDAModel) and model.vocabSize() > DRIVER_TERMS:
        return normalise_topics(stored_counts(model).withColumnRenamed("expected_count", "value"))
    described = model.describeTopics(model.vocabSize())
    return described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "p"),
    ).select("topic", F.col("p.termIndices").cast("int").alias("term_id"), F.col("p.termWeights").alias("weight"))


def topic_totals(model: LDAModel) -> list[float]:
    """Each topic's total over the vocabulary: k numbers from the vocabulary x k topic matrix."""
    return [float(x) for x in model.topicsMatrix().toArray().sum(axis=0)]


def expected_counts(model: LDAModel) -> DataFrame:
    """(topic, term_id, expected_count) of an expectation-maximisation model."""
    if isinstance(model, DistributedLDAModel) and model.vocabSize() > DRIVER_TERMS:
        return stored_counts(model)
    totals = F.array(*[F.lit(t) for t in topic_totals(model)])
    return topic_weights(model).select(
        "topic", "term_id", (F.col("weight") * F.element_at(totals, F.col("topic") + 1)).alias("expected_count")
    )


def normalise_topics(values: DataFrame) -> DataFrame:
    """(topic, term_id, weight): each (topic, term_id, value) over its topic's total (k totals, broadcast)."""
    totals = values.groupBy("topic").agg(F.sum("value").alias("total"))
    return values.join(F.broadcast(totals), "topic").select("topic", "term_id", (F.col("value") / F.col("total")).alias("weight"))


def top_terms(weights: DataFrame, n: int = 10) -> DataFrame:
    """(topic, rank, term_id, weight): the n heaviest terms per topic, ties by term_id."""
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("topic", F.col("rank").cast("int").alias("rank"), "term_id", "weight")
    )


def decode(topics: DataFrame, vocab: DataFrame, vocab_rows: int | None = None) -> DataFrame:
    """Replace term ids with words; the vocabulary is broadcast when bounded."""
    terms = term_lookup(vocab, vocab_rows, ("term_id", "term"))
    cols = [c for c in topics.columns if c != "term_id"]
    out = topics.join(terms, "term_id")
    order = [c for c in ("topic", "rank", "term_id", "term", "weight") if c in out.columns]
    return out.select(*order, *[c for c in cols if c not in order])


def document_mixtures(model: LDAModel, features: DataFrame, k: int) -> DataFrame:
    """The rows with `mixture`, the inferred weight of each topic; 1/k each for a document without vocabulary terms."""
    mixture = F.when(F.col("n_terms") > 0, vector_to_array("topicDistribution")).otherwise(F.array_repeat(F.lit(1.0 / k), k))
    return model.transform(features).withColumn("mixture", mixture)


def document_topics(model: LDAModel, features: DataFrame, k: int, keep_empty: bool = False) -> DataFrame:
    """(doc_id, topic, weight): each document's inferred topic mixture.

    Documents without vocabulary terms are dropped unless `keep_empty`.
    """
    scored = document_mixtures(model, features, k)
    if not keep_empty:
        scored = scored.where(F.col("n_terms") > 0)
    return scored.select("doc_id", F.posexplode("mixture").alias("topic", "weight")).select(
        "doc_id", F.col("topic").cast("int").alias("topic"), "weight"
    )


def avg_log_likelihood(model: LDAModel, n_docs: int) -> float | None:
    """Training log-likelihood per document (prior excluded); None for online models."""
    if isinstance(model, em_topics.EmModel):
        return model.log_likelihood() / n_docs
    if isinstance(model, DistributedLDAModel):
        return float(model.trainingLogLikelihood()) / n_docs
    return None


def umass_coherence(top: DataFrame, vectors: DataFrame, vocab: DataFrame) -> DataFrame:
    """(topic, coherence): UMass coherence of each topic's top terms (Mimno et al., 2011).

    For top terms v_1..v_M by rank, coherence = sum over m > l of
    log((D(v_m, v_l) + 1) / D(v_l)), with D the number of documents holding
    the term(s).  Each (document, top term) row meets only the higher-ranked
    terms of the same topics (at most M - 1 per topic), so the work grows
    linearly with the corpus; the pair list itself is k x M(M-1)/2 rows.
    """
    later = top.select("topic", F.col("rank").alias("r_later"), F.col("term_id").alias("later"))
    earlier = top.select("topic", F.col("rank").alias("r_earlier"), F.col("term_id").alias("earlier"))
    pairs = later.join(earlier, "topic").where(F.col("r_later") > F.col("r_earlier")).select("topic", "later", "earlier")
    top_ids = F.broadcast(top.select("term_id").distinct())
    presence = vectors.select("doc_id", "term_id").join(top_ids, "term_id")
    expanded = presence.join(F.broadcast(pairs), presence["term_id"] == pairs["later"]).select("doc_id", "topic", "later", "earlier")
    both = expanded.join(
        presence.select("doc_id", F.col("term_id").alias("earlier")), ["doc_id", "earlier"]
    ).groupBy("topic", "later", "earlier").agg(F.count(F.lit(1)).alias("co"))
    dfs = F.broadcast(vocab.select(F.col("term_id").alias("earlier"), F.col("df").alias("d_earlier")).join(top_ids.withColumnRenamed("term_id", "earlier"), "earlier"))
    scored = pairs.join(both, ["topic", "later", "earlier"], "left").join(dfs, "earlier")
    term = F.log((F.coalesce(F.col("co"), F.lit(0)) + 1) / F.col("d_earlier"))
    return scored.groupBy("topic").agg(F.sum(term).alias("coherence"))
