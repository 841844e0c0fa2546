"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir) and processes all of `docs`. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import bpe, exact_copies, languages, mixing, simhash
from wickline.llm.queries import MIX_CONFIG, read_table, read_vocabulary
from wickline.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a `lang` and keep documents scoring at least 0.5 for one language.

    Null texts and texts with no letters are dropped. A null `lang` alone does not exclude a row, unless there are no
    labelled rows to train on.
    """
    return languages.filter_by_language_score(docs, languages.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_copies.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count.

    Repeated documents keep their id. The last document of a source is truncated to fit the word budget and its
    `n_chars` is recomputed. Documents with no words are dropped.
    """
    document = F.col("document")
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(F.col("is_cut"), length).otherwise(document["n_chars"])
        )
    return (
        mixing.mix(docs, MIX_CONFIG)
        .select(document.alias("document"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids`, token count and decoded text. Null text is treated as empty."""
    return (
        bpe.round_trip(docs, read_vocabulary())
        .withColumn("n_tokens", F.size("ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
