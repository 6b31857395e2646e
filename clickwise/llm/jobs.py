"""Jobs over the corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import bpe, collocations, katz, mixing, quality, repeats, secrets, similar_sets, site_lines, suffixes, topk
from clickwise.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    documents = _table(spark, data_dir, "documents")
    judged = quality.judge(documents.select("doc_id", "text", "lang", "source"), quality.fit(documents))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "outlyingness", "lang", "source")


def page_text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text without the lines that its site repeats."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", site_lines.url_host(F.col("url")).alias("host"), site_lines.html_lines(F.col("html")).alias("text")
    )
    # The text is used twice, to find the boilerplate and to drop it; written, each page is stripped once.
    path = run_dir(spark, "page_text")
    pages.write.parquet(path)
    return site_lines.drop_boilerplate(spark.read.parquet(path), "host")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at their target weights takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents")).documents
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def top_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in 64ths."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    vectors = topk.valid_vectors(_table(spark, data_dir, "embeddings"), "embedding")
    vectors = vectors.select("vec_id", scaled.alias("vector"))
    return topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of documents with nearly the same 3-word sequences."""
    return similar_sets.similar_groups(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words that an earlier one holds."""
    rows = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without any copy of 200-byte strings that occur more than once."""
    rows = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents"), keep_first=False)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pair_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under a word-pair model that leaves out a seventh of them."""
    is_train = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != 2
    return katz.score_texts(_table(spark, data_dir, "documents"), is_train)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: how many each pattern finds, and where all of them are."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words are seldom apart."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
