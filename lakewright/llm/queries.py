"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, folder) and returns a small row for each document or vector,
with texts and lists condensed to counts and SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import contamination, credentials, interpolation, language, lexical, mixture, neighbours, repeats, simhash, tokens, toxicity, urls, whitening
from lakewright.operators.stage import compute_once
from lakewright.sources.tables import read_table


def fold(count: int, id_col: str = "doc_id") -> Column:
    """A stable fold number of a document, from its id."""
    return F.crc32(F.col(id_col).cast("string")) % count


def digest(strings: Column) -> Column:
    """SHA-256 of comma-joined strings, in hex."""
    return F.sha2(F.array_join(strings, ",").cast("binary"), 256)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in 2 bits at most."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, most=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier in the corpus."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a bigram model; fold 2 of 7 took no part in learning."""
    scored = interpolation.score_texts(read_table(spark, folder, "documents"), trains=fold(7) != 2)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by credential format, and all places."""
    found = compute_once(read_table(spark, folder, "documents").select("doc_id", "text"), spans=credentials.secret_spans(F.col("text")))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def places(spans):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    base = F.filter("spans", lambda s: s["rank"] < len(credentials.FORMATS))
    return found.select("doc_id", *(count(kind) for kind, *_ in credentials.FORMATS), digest(places(base)).alias("base_sha256"), F.array_join(places(F.col("spans")), ",").alias("spans"))


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights for sampling: documents labelled as poor are half as likely as good ones."""
    return read_table(spark, folder, "labels").where("quality is not null").selectExpr("doc_id", "if(quality = 1, 1.0D, 0.5D) as weight")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mixture takes of each document."""
    mixed = mixture.mix_sources(read_table(spark, folder, "documents"), quality_weights(spark, folder))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 2048 tokens."""
    return tokens.token_counts(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > 2048)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside fold 0 of 5."""
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic; fold 0 of 5 took no part in learning."""
    scored = toxicity.toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; fold 2 of 4 took no part in learning."""
    docs = read_table(spark, folder, "documents")
    found = language.languages(docs, language.fit_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), digest(F.col("item_ids")).alias("items_sha256"), contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and which of each group to keep."""
    found = neighbours.near_embeddings(read_table(spark, folder, "embeddings"), least=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading principal components of each embedding, scaled to variance one; one row for each."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), components=32)
    each = found.select("vec_id", "n", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"), "explained", "identity_error")
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that fit each benchmark item best."""
    return lexical.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their URLs alone."""
    return urls.judge_urls(read_table(spark, folder, "pages"))
