"""Turn raw documents into a clean training mixture.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last one adds what the mixture takes
of each.  Stages work on any rows: null texts and ids, repeated rows and empty
tables pass through with the results that the operators define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard_join, line_dedup, mixing, toxicity
from tessera.llm.staging import staged
from tessera.sources.tables import read_table

#: Share of a document's words that repeated passages must leave for the rest to be a text of its own.
MIN_LEFT = 1 / 3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a machine trained on the labelled ones."""
    machine = toxicity.train(toxicity.labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, machine).where("toxicity < 0.5").select(*(f"`{c}`" for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.

    A copy that differs in a few places would leave scraps, sewn together from
    all over its text.  So a document goes when less than ``MIN_LEFT`` of it is left.
    """
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    cut = line_dedup.without_repeated_passages(docs).where(
        (F.col("removed_words") == 0) | (words >= (words + F.col("removed_words")) * MIN_LEFT))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*(f"`{c}`" for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similar_groups(keyed, doc_id="_row_key")
    kept = groups.where("_row_key = component_id").select("_row_key").distinct()
    # Repeated rows have one key, so the second step needs no further shuffle.
    return keyed.join(kept, "_row_key").dropDuplicates(["_row_key"]).select(*(f"`{c}`" for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a noticeable part."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.where(~decontamination.is_contaminated()).select(*(f"`{c}`" for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mixture uses, each with the number of words taken from it."""
    return mixing.mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to the mixture."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
