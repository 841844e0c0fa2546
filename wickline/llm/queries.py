"""Queries that run the corpus operators on the tables in an input directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm import (
    bpe,
    exact_copies,
    languages,
    mixing,
    secret_scan,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from wickline.llm.url_filter import ALLOW, BLOCK
from wickline.session import create_local_dataframe

MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights([3, 1, 2]), scale=1.5, max_epochs=2)
TOXICITY_CONFIG = toxicity.TrainingConfig(steps_at_words=(4, 8))
VOCABULARY_FILE = "word_bpe_49k.json"

SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# URL patterns for adult, gambling, pharmacy, spam and advertising pages, applied when no site rule matches.
BLOCKED_PATTERNS = [
    *("^adult-x^", "^adult^*^videos^", "^porn^", "^xxx^"),
    *("^casino^", "^free-bets^", "^online-poker^"),
    *("^cheap-pills^", "^viagra^"),
    *("^spam-farm^", "^link-farm^"),
    *("^ads-track^", "^adserver^", "/ads/*^banner^"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching site rule or fallback pattern."""
    sites_df = create_local_dataframe(
        spark,
        SITE_RULES,
        StructType.fromDDL("host string, path string, verdict string"),
    )
    pattern_rows = [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS]
    patterns_df = create_local_dataframe(
        spark, pattern_rows, StructType.fromDDL("pattern string, verdict string")
    )
    rules_df = url_filter.build_site_rules(sites_df).union(
        url_filter.build_pattern_rules(patterns_df)
    )
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules_df
    ).drop("url")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    return exact_copies.group_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 is non-toxic; 1-3 are toxic with few, four or eight abusive words."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels_df, TOXICITY_CONFIG, grade="toxic")
    return toxicity.score(docs.select("doc_id", "text"), model).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, plus counts and a digest of base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = languages.train(docs.filter(~F.col("held_out")))
    return languages.identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 others by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize("embedding", 1024)
    )
    return top_k.search(
        vectors_df.filter(F.col("vec_id") % 100 == 0),
        vectors_df,
        10,
        exclude_own_id=True,
    )
