"""Predefined corpus queries with the signature ``query(spark, data_dir)``, over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding)
and ``conversations`` (conv_id, turn, role, text).

Large results are reported as digests so that runs can be compared cheaply. The operators return the full data.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bpe, chat, warc
from logloom.llm.exact_duplicates import find_exact_duplicates
from logloom.llm.languages import language_mixture, train_language_model
from logloom.llm.licenses import scan_licenses
from logloom.llm.near_duplicates import near_duplicates
from logloom.llm.packing import pack
from logloom.llm.search import quantize, top_inner_products
from logloom.llm.vocabulary import Vocabulary, tokenizer_file
from logloom.session import new_workspace_path
from logloom.sources.tables import repartition_if_small

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

LARGEST_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    vocabulary = Vocabulary.from_rank_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
        return pa.array(digests, pa.string())

    return bpe.encode(
        repartition_if_small(read_corpus(spark, data_dir, "documents")), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and classify all; ``held_out`` flags the rest."""
    documents = repartition_if_small(read_corpus(spark, data_dir, "documents"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = language_mixture(
        F.col("text"), train_language_model(documents.filter(~is_held_out))
    )
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licenses detected in each document, with their match positions."""
    return scan_licenses(
        repartition_if_small(read_corpus(spark, data_dir, "documents"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in packed 1,024-token sequences."""
    return pack_with_checksums(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its ``ids`` and their CRC-32."""
    pieces = pack(
        documents,
        Vocabulary.from_tokenizer_json(
            tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
        ),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates(read_corpus(spark, data_dir, "documents")).drop("text_key")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in the shared workspace, read them back and return the page records."""
    chunks = warc.chunk_pages(read_corpus(spark, data_dir, "pages"))
    return warc.page_records(
        warc.read_archives(
            warc.write_archives(chunks, new_workspace_path(spark, "archives"))
        )
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth embedding, quantized in steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash the recovered turns and loss texts.

    Hashing requires collecting each conversation into a single row; the formatting itself does not.
    """
    parsed_windows = chat.format_windows(turns).select(
        "conv_id",
        F.length("text").alias("characters"),
        F.struct(
            "first_turn",
            chat.parse_new_turns(F.col("text"), F.col("repeated_turns")).alias("turns"),
            chat.extract_loss_texts(F.col("text"), F.col("loss_spans")).alias(
                "targets"
            ),
        ).alias("window"),
    )
    conversations = parsed_windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("window")).alias("windows"),
        F.sum("characters").alias("formatted_chars"),
    )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    all_turns = F.flatten("windows.turns")
    loss_text = F.array_join(F.flatten("windows.targets"), "")
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(all_turns, serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
