"""Text-preparation jobs over a folder of tables.

Each job reads whole tables, applies one operator with production settings
and returns its result, with digests in place of token ids or texts where
those would only repeat the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    class_lm,
    contamination,
    fingerprints,
    language,
    licenses,
    line_dedup,
    merkle,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    whitening,
)
from basketry.llm.frames import stored
from basketry.session import read_table, run_dir

SHARDS = 40


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id as text; fold 0 is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the labels of fold 0 of 5."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0), "quality", metadata=["n_chars"])
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), model, metadata=["n_chars"])
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def pack_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of up to 1,024 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    sharded = sharding.assign_shards(rows, F.col("text_hash"), F.col("size"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text, and how alike it is to an edited copy and to the next document.

    The edit replaces the second half of a text by the beginning of the next
    one in descending order of ids; the last document is followed by the first.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("tie", F.xxhash64("text"))
    dealt = neighbours.ranges(docs, "doc_id", 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    heads = neighbours.range_heads(dealt, "doc_id", F.col("tie"), "text", "head")
    heads = stored(heads.withColumn("head_sketch", fingerprints.sketch(F.col("head"))), "range-heads")
    within = neighbours.within_range("doc_id", F.col("tie"))
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    following = dealt.withColumn("next", F.lead(F.struct("text")).over(within)).join(heads, "_range", "left")
    edited = following.select(
        "doc_id", "tie", "_range", "text", "head_sketch", chars.cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), chars - half), F.substr(F.coalesce("next.text", "head"), F.lit(1), half)).alias("edited"),
    )
    sketched = edited.select(
        "doc_id", "tie", "_range", "n_chars", "head_sketch", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch(F.col("text")).alias("sketch"), fingerprints.sketch(F.col("edited")).alias("edited_sketch"),
    )
    following = F.coalesce(F.lead("sketch").over(within), "head_sketch")
    compared = sketched.withColumn("next_sketch", following)
    return compared.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id files of all documents, written to the shared folder and read back."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return language.identify_languages(docs, "lang", "source").select("doc_id", "lang", "source", "language", "confidence")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup, and its address."""
    pages = read_table(spark, data_dir, "pages")
    host = F.try_parse_url("url", F.lit("HOST"))
    declared = F.lower(F.regexp_extract("html", r"<html[^>]*\blang=[\"']?([A-Za-z]+)", 1))
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    prepared = pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), F.nullif(declared, F.lit("")).alias("declared"), text.alias("text")
    )
    return language.identify_languages(prepared, "declared", "host", "suffix").drop("text")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model fitted without fold 0 of 10."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = class_lm.train(docs.where(_fold(10) != 0))
    return class_lm.score(docs.withColumn("held_out", _fold(10) == 0), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten or more consecutive words of a benchmark item, and of which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated and nearly repeated lines left in one place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group that it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(simhash.with_simhash(docs).drop("text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents by language, checked after the character counts of one in seven were raised.

    A changed document must no longer lead to the root; all others must.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), merkle.row_digest(*map(F.col, columns)).alias("leaf"),
        F.when(tampered, merkle.row_digest(*altered)).alias("changed"),
    )
    return merkle.build_manifest(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document declares, and where the phrases stand that always count."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("detections", lambda d: d["rank"] == 0)
    starts = F.transform(phrases, lambda d: d["first_word"].cast("long"))

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        licenses.confidence(F.col("detections")).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every complete embedding, one row per component.

    Entries are put on a grid of 1/64 first, so that sums over all rows are exact.
    """
    rows = read_table(spark, data_dir, "embeddings")
    vectors = rows.select("vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("vector"))
    found = whitening.whiten(vectors, "vector", 32)
    return found.select(
        "vec_id", F.posexplode("whitened").alias("component", "value"), "n", F.col("deviation").cast("long"), "explained", "identity_error"
    ).select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("component")).alias("explained"), "identity_error",
    )
