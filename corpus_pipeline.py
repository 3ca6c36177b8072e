"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder of the other tables. All but the last return documents
with the columns they came with; the last adds ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, mixing, near_duplicates, quality, sharding
from ledgerspark.llm.jobs import DOMAIN_WEIGHTS, labelled_domains
from ledgerspark.llm.scratch import Scratch


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id ``rejected`` doesn't hold; those without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or read unlike trusted text."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return quality.judge(docs, quality.fit_ratio(docs, trusted)).where("quality.kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of texts that are 80 percent alike or more."""
    return _without(docs, near_duplicates.group_near_duplicates(docs, percent=80).where("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_benchmark_text(docs, items))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out domains that hold more than their share of all tokens."""
    labelled = labelled_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    classifier = mixing.DomainClassifier(docs, labelled)
    described = Scratch(spark, "mixing").keep(classifier.posteriors(docs), "posteriors")
    rates = mixing.fit_rates(described, classifier.domains, DOMAIN_WEIGHTS, slack=0.08)
    return _without(docs, rates.where(mixing.copies(F.col("rate"), F.col("doc_id")) == 0))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a place in one of eight shards."""
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return sharding.assign_shards(docs).select(*kept, "shard", "slot")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", mix_domains),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing down what each keeps."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
