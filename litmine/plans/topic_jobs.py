"""Topic-model jobs: training on the article corpus and the tables derived from the model."""

from __future__ import annotations

import os
import time
from dataclasses import dataclass, replace

from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words
from litmine.operators import term_sums, topic_updates
from litmine.operators import topics as tp
from litmine.operators import vocabulary as voc
from litmine.plans.corpus import (
    DEFAULT_MAX_DF,
    DEFAULT_MIN_DF,
    DEFAULT_VOCAB_SIZE,
    Corpus,
    article_input,
    article_tokens,
    check_vocab_options,
    explode_tokens,
    kept_tokens,
    labeled_documents,
    prepare,
    stop_words,
)
from litmine.session import read_table, run_dir, utc_instant, utc_wallclock
from litmine.sinks import VersionedTable, write_table
from litmine.sources import articles

EM_DEFAULTS = tp.LdaSettings()
ONLINE_DEFAULTS = tp.LdaSettings(algorithm="online")
TERMS_PER_TOPIC = 10
NEW_LISTING_CUTOFF = "2024-01-01 00:00:00"


@dataclass
class TopicRun:
    """A fitted model with the corpus it was trained on and the run's timings."""

    corpus: Corpus
    features: DataFrame
    model: LDAModel
    settings: tp.LdaSettings
    preprocess_seconds: float
    train_seconds: float

    def expected_counts(self) -> DataFrame:
        return tp.expected_counts(self.model)

    def weights(self) -> DataFrame:
        return tp.topic_weights(self.model)

    def top_terms(self, n: int = TERMS_PER_TOPIC) -> DataFrame:
        return tp.top_terms(self.weights(), n)

    def described(self, n: int = TERMS_PER_TOPIC) -> DataFrame:
        """(topic, rank, term, weight): the heaviest words of each topic."""
        return tp.decode(self.top_terms(n), self.corpus.vocab, self.corpus.vocab_rows).select("topic", "rank", "term", "weight")

    def avg_log_likelihood(self) -> float | None:
        return tp.avg_log_likelihood(self.model, self.corpus.n_docs)

    def report(self) -> DataFrame:
        """One row: corpus counts, optimizer, k, fit score and timings."""
        s = self.corpus.summary()
        return s.select(
            "n_docs",
            "vocab_size",
            "n_nonzero",
            "n_tokens",
            F.lit(self.settings.algorithm).alias("algorithm"),
            F.lit(self.settings.k).cast("int").alias("k"),
            F.lit(self.avg_log_likelihood()).cast("double").alias("avg_log_likelihood"),
            F.lit(self.preprocess_seconds).cast("double").alias("preprocess_seconds"),
            F.lit(self.train_seconds).cast("double").alias("train_seconds"),
        )


def fit(
    doc_ids: DataFrame,
    tokens: DataFrame,
    settings: tp.LdaSettings,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: float = DEFAULT_MIN_DF,
    max_df: float = DEFAULT_MAX_DF,
    checkpoint_dir: str | None = None,
    started: float | None = None,
) -> TopicRun:
    """Prepare the corpus of (doc_id, term) tokens and train; options are checked first."""
    settings = settings.validated()
    check_vocab_options(vocab_size, min_df, max_df)
    t0 = started if started is not None else time.perf_counter()
    corpus = prepare(doc_ids, tokens, vocab_size, min_df, max_df)
    n_entries = corpus.vocab.agg(F.sum("df")).first()[0]
    features = tp.pack_vectors(corpus.doc_ids, corpus.vectors, corpus.vocab_rows, corpus.n_docs, n_entries)
    features.count()
    t1 = time.perf_counter()
    model = tp.train(features, settings, corpus.n_docs, checkpoint_dir)
    t2 = time.perf_counter()
    return TopicRun(corpus, features, model, settings, t1 - t0, t2 - t1)


def fit_articles(spark: SparkSession, data_dir: str, settings: tp.LdaSettings = EM_DEFAULTS, checkpoint_dir: str | None = None) -> TopicRun:
    """The default article run: built-in stop words, default vocabulary, the given optimizer."""
    settings = settings.validated()
    t0 = time.perf_counter()
    src = article_input(read_table(spark, data_dir, "article_lines"))
    return fit(src.doc_ids, article_tokens(src, builtin_words()), settings, checkpoint_dir=checkpoint_dir, started=t0)


# ---- model tables ------------------------------------------------------------------------------


def lda_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, term_id, expected_count) of the default expectation-maximisation fit."""
    return fit_articles(spark, data_dir).expected_counts()


def lda_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, term_id, weight) of the default online fit, weights normalised per topic."""
    return fit_articles(spark, data_dir, ONLINE_DEFAULTS).weights()


def lda_tuned(spark: SparkSession, data_dir: str, doc_concentration: float = 1.1, topic_concentration: float = 1.1) -> DataFrame:
    """Expectation-maximisation with explicit priors; invalid priors fail before training."""
    settings = replace(EM_DEFAULTS, doc_concentration=doc_concentration, topic_concentration=topic_concentration)
    return fit_articles(spark, data_dir, settings).expected_counts()


def lda_em_checkpointed(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None, max_iterations: int = 30, checkpoint_interval: int = 10
) -> DataFrame:
    """Expectation-maximisation writing checkpoints every `checkpoint_interval` iterations."""
    folder = checkpoint_dir or os.path.join(run_dir(spark, "lda_checkpoints"), "em")
    settings = replace(EM_DEFAULTS, max_iterations=max_iterations, checkpoint_interval=checkpoint_interval)
    return fit_articles(spark, data_dir, settings, checkpoint_dir=folder).expected_counts()


def avg_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """(algorithm, avg_log_likelihood): the fit score of em; null for online, which has none, so it isn't trained."""
    em = fit_articles(spark, data_dir).avg_log_likelihood()
    return spark.createDataFrame([("em", em), ("online", None)], "algorithm string, avg_log_likelihood double")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, rank, term_id, weight): ten heaviest terms per topic of the em model."""
    return fit_articles(spark, data_dir).top_terms()


def topic_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, term_id, term, weight) over the whole vocabulary of the em model."""
    run = fit_articles(spark, data_dir)
    return tp.decode(run.weights(), run.corpus.vocab, run.corpus.vocab_rows).select("topic", "term_id", "term", "weight")


def _document_topics(run: TopicRun) -> DataFrame:
    return tp.document_topics(run.model, run.features, run.settings.k)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, topic, weight): topic mixture of every document with vocabulary terms."""
    return _document_topics(fit_articles(spark, data_dir))


def dominant_topic(doc_topics: DataFrame) -> DataFrame:
    """(doc_id, topic, weight): each document's heaviest topic, ties to the lower topic number."""
    best = F.max(F.struct(F.col("weight"), (-F.col("topic")).alias("neg_topic")))
    return doc_topics.groupBy("doc_id").agg(best.alias("b")).select(
        "doc_id", (-F.col("b.neg_topic")).cast("int").alias("topic"), F.col("b.weight").alias("weight")
    )


def dominant_topic_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return dominant_topic(document_topics(spark, data_dir))


def top_documents(doc_topics: DataFrame, n: int = 10) -> DataFrame:
    """(topic, rank, doc_id, weight): the n documents weighing each topic most, ties by doc_id.

    Two stages keep every sort bounded: the top n per (topic, input partition),
    then the top n of those few candidates per topic.
    """
    order = [F.desc("weight"), F.asc("doc_id")]
    local = Window.partitionBy("topic", "_part").orderBy(*order)
    candidates = (
        doc_topics.withColumn("_part", F.spark_partition_id())
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= n)
        .drop("_r", "_part")
    )
    final = Window.partitionBy("topic").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= n)
        .select("topic", F.col("rank").cast("int").alias("rank"), "doc_id", "weight")
    )


def top_documents_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_documents(document_topics(spark, data_dir))


def _listing(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The listed files with the given columns, one row per file (rows with one file are identical)."""
    return read_table(spark, data_dir, "article_manifest").select("file", *cols).distinct()


def journal_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(journal, topic, n_docs, mean_weight): average topic mixture of each journal's documents."""
    doc_topics = document_topics(spark, data_dir)
    journals = _listing(spark, data_dir, "journal").where(F.col("journal").isNotNull()).withColumnRenamed("file", "doc_id")
    return (
        doc_topics.join(journals, "doc_id")
        .groupBy("journal", "topic")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean_weight"))
    )


def topic_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, topic, n_docs, mean_weight): average topic mixture per UTC year of last update."""
    doc_topics = document_topics(spark, data_dir)
    years = (
        _listing(spark, data_dir, "updated_at")
        .where(F.col("updated_at").isNotNull())
        .select(F.col("file").alias("doc_id"), F.year(utc_wallclock(F.col("updated_at"), spark)).cast("int").alias("year"))
    )
    return (
        doc_topics.join(years, "doc_id")
        .groupBy("year", "topic")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean_weight"))
    )


# ---- whole runs and reports -----------------------------------------------------------------


def topic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(topic, rank, term, weight): the default job; writes the topics and its report row."""
    run = fit_articles(spark, data_dir)
    topics = run.described()
    out = out_dir or run_dir(spark, "topic_model")
    write_table(topics, os.path.join(out, "topics"))
    write_table(run.report(), os.path.join(out, "summary"))
    return topics


def topic_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report row of the default job; the row and the topic table are written as tables."""
    run = fit_articles(spark, data_dir)
    out = out_dir or run_dir(spark, "topic_report")
    report = run.report()
    write_table(report, os.path.join(out, "summary"))
    write_table(run.described(), os.path.join(out, "topics"))
    return report


def choose_topic_count(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """(k, avg_log_likelihood, held_out_log_likelihood, chosen): one em fit per k; the best held-out score is chosen."""
    src = article_input(read_table(spark, data_dir, "article_lines"))
    return compare_topic_counts(prepare(src.doc_ids, article_tokens(src, builtin_words())), ks)


def compare_topic_counts(corpus: Corpus, ks: tuple[int, ...], settings: tp.LdaSettings = EM_DEFAULTS) -> DataFrame:
    """Scores of one model per topic count, trained on four fifths of the documents; ties go to fewer topics.

    Each other document is cut in two by its words: its topics are inferred from one half, and the other half is scored
    with them. The score of the training documents is reported too, but it favours more topics. Without any word to score
    the held-out column is null and the training score decides. The vocabulary is that of the whole corpus.
    """
    spark, held_out = corpus.doc_ids.sparkSession, F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    train_ids, test_ids = corpus.doc_ids.where(~held_out), corpus.doc_ids.where(held_out)
    n_train = train_ids.count()
    features = tp.pack_vectors(train_ids, corpus.vectors.where(~held_out), corpus.vocab_rows, n_train)
    shown = F.pmod(F.xxhash64("doc_id", "term_id"), F.lit(2)) == 0
    test = corpus.vectors.where(held_out)
    seen = tp.pack_vectors(test_ids, test.where(shown), corpus.vocab_rows, corpus.n_docs - n_train)
    rows = []
    for k in ks:
        model = tp.train(features, replace(settings, k=k), n_train)
        rows.append((k, tp.avg_log_likelihood(model, n_train), tp.completion_score(model, seen, test.where(~shown), k)))
    best = max(rows, key=lambda r: (r[1] if r[2] is None else r[2], -r[0]))[0]
    return spark.createDataFrame([(*row, row[0] == best) for row in rows], "k int, avg_log_likelihood double, held_out_log_likelihood double, chosen boolean")


def topic_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online topics with every distinct stored line as its own document."""
    lines = articles.distinct_lines(read_table(spark, data_dir, "article_lines"))
    docs = lines.select(F.concat_ws("#", "file", F.col("line_no").cast("string")).alias("doc_id"), "line")
    docs = docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")  # cleaning takes long for the size of the text
    tokens = explode_tokens(kept_tokens(docs, "doc_id", "line", builtin_words()))
    run = fit(docs.select("doc_id"), tokens, ONLINE_DEFAULTS)
    return run.described()


def fit_labeled(spark: SparkSession, data_dir: str, settings: tp.LdaSettings = EM_DEFAULTS) -> TopicRun:
    """Topics of the labelled corpus: extra list lab_extra, vocabulary 2000, min_df 2, max_df 0.9."""
    settings = settings.validated()
    t0 = time.perf_counter()
    docs = labeled_documents(spark, data_dir)
    words = stop_words(spark, data_dir, "lab_extra")
    tokens = explode_tokens(kept_tokens(docs, "rec_id", "text", words))
    return fit(docs.select(F.col("rec_id").alias("doc_id")), tokens, settings, 2000, 2, 0.9, started=t0)


def topic_model_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(topic, rank, term, weight) of the labelled corpus; its report row is written beside."""
    run = fit_labeled(spark, data_dir)
    out = out_dir or run_dir(spark, "topic_model_csv")
    write_table(run.report(), os.path.join(out, "summary"))
    return run.described()


# ---- new articles ---------------------------------------------------------------------------------


@dataclass
class NewArticleSplit:
    run: TopicRun
    new_ids: DataFrame  # (doc_id)
    new_vectors: DataFrame  # (doc_id, term_id, n)
    all_ids: DataFrame  # (doc_id) of every document
    all_counts: DataFrame  # (doc_id, term, n) of every document
    new_features: DataFrame  # (doc_id, features, n_terms)
    n_new: int


def split_new_articles(spark: SparkSession, data_dir: str, cutoff: str = NEW_LISTING_CUTOFF) -> NewArticleSplit:
    """Train the online model on documents not listed since `cutoff`; vectorise the new ones.

    Vocabulary and model see the training documents only.
    """
    src = article_input(read_table(spark, data_dir, "article_lines")).keeping_tokens()
    listing = read_table(spark, data_dir, "article_manifest")
    new_files = (
        listing.where(F.col("listed_at") >= utc_instant(cutoff))
        .select(F.col("file").alias("doc_id"))
        .distinct()
    )
    new_ids = src.doc_ids.join(new_files, "doc_id", "left_semi")
    train_ids = src.doc_ids.join(new_files, "doc_id", "left_anti")
    tokens = article_tokens(src, builtin_words())
    train_tokens = tokens.join(train_ids, "doc_id", "left_semi")
    run = fit(train_ids, train_tokens, ONLINE_DEFAULTS)
    all_counts = voc.doc_term_counts(tokens)
    new_counts = all_counts.join(new_ids, "doc_id", "left_semi")
    new_vectors = voc.count_vectors(new_counts, run.corpus.vocab, run.corpus.vocab_rows)
    new_ids = new_ids.persist()
    n_new = new_ids.count()
    new_features = tp.pack_vectors(new_ids, new_vectors, run.corpus.vocab_rows, n_new)
    return NewArticleSplit(run, new_ids, new_vectors, src.doc_ids, all_counts, new_features, n_new)


def infer_topics_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, topic, weight) for every newly listed document, with the model of the older ones."""
    split = split_new_articles(spark, data_dir)
    return tp.document_topics(split.run.model, split.new_features, split.run.settings.k, keep_empty=True)


def held_out_log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_docs, n_tokens, log_perplexity) of the online model on the new documents it never saw."""
    split = split_new_articles(spark, data_dir)
    n_tok = int(split.new_vectors.agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0])
    value = float(split.run.model.logPerplexity(split.new_features)) if n_tok > 0 else None
    return spark.createDataFrame([(split.n_new, n_tok, value)], "n_docs bigint, n_tokens bigint, log_perplexity double")


def update_topic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(topic, term_id, before, after): the older articles' model before and after it has learnt the newly listed ones.

    Each month of listing is one batch, oldest first. The model is saved after every batch, beside its vocabulary, so that
    the next month can start from `topic_updates.load`.
    """
    split = split_new_articles(spark, data_dir)
    path = out_dir or run_dir(spark, "updated_topic_model")
    month = F.date_format(F.min(utc_wallclock(F.col("listed_at"), spark)), "yyyy-MM").alias("month")
    listed = _listing(spark, data_dir, "listed_at").groupBy(F.col("file").alias("doc_id")).agg(month)
    write_table(split.run.corpus.vocab, os.path.join(path, "vocabulary"))
    write_table(term_sums.packed(split.new_ids.join(listed, "doc_id"), split.new_vectors), os.path.join(path, "new_articles"), ["month"])
    schema = "doc_id string, terms array<int>, counts array<bigint>, month string"
    new = spark.read.schema(schema).parquet(os.path.join(path, "new_articles"))
    settings, models = split.run.settings, VersionedTable(spark, os.path.join(path, "model"))
    state = topic_updates.TopicState(split.run.model.topicsMatrix().toArray(), settings.max_iterations, split.run.corpus.n_docs)
    topic_updates.save(state, models)
    before = models.read().select("topic", "term_id", F.col("value").alias("before"))
    for row in new.select("month").distinct().orderBy("month").collect():
        state = topic_updates.learn(state, new.where(F.col("month") == row.month), settings)
        topic_updates.save(state, models)
    return before.join(models.read().select("topic", "term_id", F.col("value").alias("after")), ["topic", "term_id"])


def fit_text_table(spark: SparkSession, data_dir: str, table: str = "documents", settings: tp.LdaSettings = EM_DEFAULTS) -> TopicRun:
    """The default job over any stored table of texts (doc_id, text): every row is a document."""
    settings = settings.validated()
    t0 = time.perf_counter()
    docs = read_table(spark, data_dir, table).select("doc_id", "text").where(F.col("text").isNotNull())
    docs = docs.repartition("doc_id")
    tokens = explode_tokens(kept_tokens(docs, "doc_id", "text", builtin_words()))
    return fit(docs.select("doc_id"), tokens, settings, started=t0)


def topic_model_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, rank, term, weight): the default em job over the stored `documents` texts."""
    return fit_text_table(spark, data_dir).described()


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, coherence): UMass coherence of the ten heaviest terms of each em topic (higher is better)."""
    run = fit_articles(spark, data_dir)
    return tp.umass_coherence(run.top_terms(), run.corpus.vectors, run.corpus.vocab)
