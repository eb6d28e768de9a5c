"""The corpus-preparation jobs over a folder of tables, one function each.

The folder holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ...),
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). The vocabulary comes from
the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.alignment import align_tokenizers, read_piece_model
from tillroll.llm.bpe import encode_round_trip, read_vocabulary
from tillroll.llm.documents import read_documents
from tillroll.llm.language import identify_languages
from tillroll.llm.manifest import audit_tampering
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.packing import pack_documents
from tillroll.llm.passages import passage_digests
from tillroll.llm.personal_data import report_personal_data
from tillroll.llm.quality import judge_quality
from tillroll.llm.sharding import shard_by_bytes
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.token_files import token_matrices
from tillroll.llm.toxicity import score_severity
from tillroll.session import ensure_checkpoint_dir, work_root
from tillroll.sources.tables import read_table


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    return score_severity(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, by the slot map kept for this folder."""
    docs = read_documents(spark, data_dir)
    return shard_by_bytes(docs, n_shards=8, map_path=f"{work_root(spark)}/slot_maps/{crc32(data_dir.encode()):08x}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their decoding."""
    return encode_round_trip(read_documents(spark, data_dir), read_vocabulary())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few 2,048-token sequences as possible."""
    return pack_documents(read_documents(spark, data_dir), read_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    return identify_languages(read_documents(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    ensure_checkpoint_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return judge_quality(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_documents(spark, data_dir))


def document_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of packed token ids, ready for a training loader."""
    return token_matrices(read_documents(spark, data_dir), read_vocabulary())


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return passage_digests(read_documents(spark, data_dir))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof of membership in the table's manifest, and whether a tampered claim is found out."""
    return audit_tampering(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds mail addresses, card and phone numbers, secrets and the like."""
    return report_personal_data(read_documents(spark, data_dir))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokenizers(read_documents(spark, data_dir), read_vocabulary(), read_piece_model())
