"""One job per corpus operator: ``(spark, folder) -> DataFrame`` over the whole tables.

The operators return texts, spans and tables; these jobs reduce them to counts and
digests by document, which are small enough to store and compare between runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.scratch import scratch_folder
from gridledger.llm.jaccard_join import similar_documents
from gridledger.llm.license_scan import find_licenses
from gridledger.llm.near_dedup import near_duplicates
from gridledger.llm.packing import pack_documents
from gridledger.llm.pieces import decode_pieces, encode_pieces
from gridledger.llm.quality_rules import judge
from gridledger.llm.ranked_search import search
from gridledger.llm.secret_scan import find_secrets, known_findings, train
from gridledger.llm.substring_dedup import remove_repeats
from gridledger.llm.token_store import read_tokens, write_tokens
from gridledger.llm.toxicity import toxicity, train_on

END_OF_DOCUMENT = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's 13-word windows, and a digest of the rest."""
    cut = remove_repeats(_documents(spark, folder).select("doc_id", "text"), width=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies (0.75 of five-word shingles) and whether it stands for the group."""
    return near_duplicates(_documents(spark, folder), percent=75)


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back, and return each one's place and checksum."""
    path = f"{scratch_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(_documents(spark, folder), path, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; one row per piece with its place and checksum."""
    pieces = pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT, 4096)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of words, symbols and repeats, and whether line-first cleaning keeps it."""
    judged = judge(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents with its place and score; the secret itself is given as a digest."""
    found = find_secrets(_documents(spark, folder), train(known_findings(spark)))
    return found.select("doc_id", "place", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity.  A third of the ids is held out of training, so that the model can be measured."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again; the digest shows whether the text came back whole."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_pieces(docs, model).select("doc_id", F.crc32("ids").alias("ids_crc32"), (F.octet_length("ids") / 4).cast("long").alias("n_ids"), "ids")
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", "n_ids", "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its lines and its similarity to the template."""
    return find_licenses(_documents(spark, folder))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group that links of 0.8 of five-word shingles join it to; no link is missed."""
    return similar_documents(_documents(spark, folder), percent=80)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, as suspects of leaked test data."""
    return search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
