"""Run the corpus operators with their production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and the flags
``quality`` and ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``; ``conversations`` has
``conv_id``, ``turn``, ``role`` and ``text``; ``benchmark`` has ``item_id`` and ``text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm import (
    best_position,
    bpe,
    fingerprints,
    jaccard,
    maxscore,
    mixing,
    neighbours,
    passages,
    prefix_trie,
    quality,
    suffixes,
    term_index,
    token_counts,
    token_store,
)
from poolscope.llm.chunks import vocabulary_path
from poolscope.runtime import new_work_folder
from poolscope.sources import folders

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 0
TOXIC, JUNK, CLEAN = range(3)
MIX_BUDGET_RATIO = 1.5
TOP_K = 20
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.OrdinalModel:
    """Train the quality classifier on three grades: toxic, non-toxic junk, and clean.

    Labels whose grade cannot be determined because of null flags are ignored.
    """
    grade = (
        F.when(F.expr("toxic = 1"), TOXIC)
        .when(F.expr("quality = 0 AND toxic = 0"), JUNK)
        .when(F.expr("quality = 1 AND toxic = 0"), CLEAN)
    )
    return quality.fit(docs, labels.select("doc_id", grade.alias("grade")))


def source_weights() -> Column:
    """Return a column that cycles through the weights 3, 1 and 2 by ``source_no``."""
    return F.expr("array(3, 1, 2)[source_no % 3]")


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs, min_grade=CLEAN).drop("text")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to the next one by descending id."""
    return fingerprints.with_next_document(read_table(spark, sf_dir)).select(
        "doc_id",
        fingerprints.sketch_to_hex("sketch").alias("fingerprint"),
        "distinct_shingles",
        fingerprints.estimate_jaccard("sketch", "next_sketch").alias("near_next"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges (cosine >= 0.9) and connected component, with audited recalls."""
    result = neighbours.find_near_duplicates(read_table(spark, sf_dir, "embeddings"))
    recalls = {
        "audit_recall": result.recall,
        "uncrowded_recall": result.uncrowded_recall,
    }
    return result.groups.withColumns(
        {name: F.lit(value) for name, value in recalls.items()}
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are near-duplicates of earlier passages."""
    deduped = passages.remove_passages(
        read_table(spark, sf_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        *_span_totals(),
        "source_id",
        F.col("kept_text").alias("text"),
    )


def counted_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with the trees used to update it after edits."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary_path(TOKENIZER))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to a temporary store and return each document's offset and checksum."""
    path = new_work_folder(spark, "tokens")
    docs = read_table(spark, sf_dir)
    store = token_store.write_tokens(docs, path, vocabulary_path(TOKENIZER), END_ID)
    folders.delete_on_exit(spark, path)
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    mix = mixing.mix_sources(
        read_table(spark, sf_dir), source_weights(), MIX_BUDGET_RATIO
    )
    word_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(word_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    return bpe.encode(docs, vocabulary_path(RANKS), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.similar_groups(
        read_table(spark, sf_dir), shingle_words=4, threshold=0.85
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return removal statistics."""
    deduped = suffixes.remove_duplicate_substrings(
        read_table(spark, sf_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        *_span_totals(),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector.

    Vectors are quantized in steps of 1/64, and self-matches are excluded.
    """
    vectors = maxscore.quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return maxscore.top_inner_products(queries, vectors, TOP_K, skip_own=True)


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with the tokens saved by sharing its subtree."""
    turns = prefix_trie.number_turns(read_table(spark, sf_dir, "conversations"))
    return prefix_trie.with_ending_hashes(prefix_trie.build_trie(turns))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 documents that best match the terms of each benchmark item."""
    index = term_index.build_index(read_table(spark, sf_dir))
    queries = read_table(spark, sf_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    return best_position.search(index, queries, TOP_K).withColumnRenamed(
        "query_id", "item_id"
    )


def _span_totals() -> list[Column]:
    return [
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
    ]
