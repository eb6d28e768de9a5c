"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns documents with the same columns; the last one
returns the packed pieces. ``run`` writes every stage as Parquet and reads it
again, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import read_vocabulary
from tillroll.llm.documents import read_documents, lean_workers
from tillroll.llm.language import in_known_language
from tillroll.llm.packing import pack_documents
from tillroll.llm.passages import remove_repeated_passages
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.toxicity import severity_of, train_severity
from tillroll.session import ensure_checkpoint_dir, new_run_folder
from tillroll.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones are in."""
    lean_workers(spark)
    return in_known_language(docs)


def without_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    lean_workers(spark)
    model = train_severity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(~severity_of(docs, model)["toxic"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows with a null ``doc_id`` belong to no group and stay, and rows that
    share a ``doc_id`` stay or go together.
    """
    lean_workers(spark)
    copies = (near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
              .agg(F.bool_and(F.col("component_id") != F.col("doc_id")).alias("copy")).where("copy"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    lean_workers(spark)
    # A name that no column of the documents has.
    new = "_" + max(docs.columns, key=len)
    cut, kept = remove_repeated_passages(docs, into=new), F.col(new)
    left = F.when(kept["n_removed"] > 0, kept["text"]).otherwise(F.col("text"))
    changed = {"text": left} | ({"n_chars": F.when(kept["n_removed"] > 0, F.length(kept["text"]))
                                 .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
                                if "n_chars" in docs.columns else {})
    return (cut.where((kept["n_removed"] == 0) | (kept["n_removed"] < kept["n_words"]))
            .select([changed.get(c, F.col(c)).alias(c) for c in docs.columns]))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    lean_workers(spark)
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", identified_language),
    ("toxicity", without_toxicity),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir`` and return the packed pieces."""
    ensure_checkpoint_dir(spark)
    folder, docs = new_run_folder(spark, "corpus"), read_documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
