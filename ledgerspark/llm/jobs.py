"""Corpus jobs ``(spark, root)`` over the tables ``<root>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    clusters,
    decontamination,
    language_id,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    scratch,
    secret_scan,
    sharding,
    substrings,
    url_filter,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts, likelihood ratio and verdict of every document.

    Trusted are the documents that ``labels`` gives quality 1.
    """
    docs = _table(spark, root, "documents")
    ratios = quality.fit_ratio(docs, _table(spark, root, "labels").where("quality = 1"))
    return quality.judge(docs, ratios).select("doc.doc_id", "quality.*")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, in eight shards of equal row counts."""
    docs = _table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(light).select(
        "row.doc_id", "row.source", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document that declares a licence."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule or reputation verdict of every page url.

    A page names the document it shows by the last number in its path; its
    outcome is good if ``labels`` gives that document quality and no toxicity.
    """
    pages = _table(spark, root, "pages")
    shown = pages.select(
        url_filter.url_host(F.col("url")).alias("host"),
        F.regexp_extract(url_filter.url_path(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1).try_cast("long").alias("doc_id"),
    )
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = _table(spark, root, "labels").select("doc_id", good.cast("int").alias("good"))
    return url_filter.filter_urls(pages, shown.join(labels, "doc_id"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, those whose id has a CRC-32 with remainder 1 by 3,
    is held out: the classifier learns from the others alone.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    langs, model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, langs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return decontamination.find_benchmark_text(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain each labelled document belongs to: ``toxic``, ``poor`` or ``good``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


#: Shares of all tokens that the mixed corpus should have.
DOMAIN_WEIGHTS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, domain posteriors and rate of every document."""
    docs = _table(spark, root, "documents")
    classifier = mixing.DomainClassifier(docs, labelled_domains(_table(spark, root, "labels")))
    described = scratch.Scratch(spark, "mixing").keep(classifier.posteriors(docs), "posteriors")
    return mixing.fit_rates(described, classifier.domains, DOMAIN_WEIGHTS)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 50-byte passages takes from every document."""
    cut = substrings.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every complete embedding, with the distances to the centroids added up."""
    found = clusters.cluster_vectors(_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely two language models find each document.

    A seventh of the documents, those whose id has a CRC-32 with remainder 2 by 7,
    is held out: the models learn from all the others.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_bytes", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
