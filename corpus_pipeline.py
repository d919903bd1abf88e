"""Turn raw documents into a training mix.

Each stage takes the documents that the one before kept, and returns documents with the same columns;
the last returns what the mix takes of each. Every stage is written as Parquet and read again, so a
stage starts from a table however large, and a failed run can go on from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontaminate, mixing, near_duplicates, repeats, toxicity
from tidepool.llm.scratch import stored
from tidepool.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    classifier = toxicity.train_on_folder(spark, sf_dir, docs)
    return toxicity.score(docs, classifier, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    found = repeats.remove_repeats(docs, "_repeats")
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.kept_text")).otherwise(F.col("text"))
    n_chars = F.when(F.col("_repeats.n_removed") > 0, F.length("_repeats.kept_text")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": n_chars.cast("long")}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages aren't a notable part."""
    return decontaminate.drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document, by the target weights of the sources."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
