"""Industry classification from the tokens in a company's name and stock description."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.values import ascii_lower
from wickline.operators.joins import lookup_join
from wickline.scratch import checkpoint

# Added to every profile, so its counts give the class priors. The empty string cannot collide with a real token.
_PRIOR_TOKEN = ""
_SMOOTHING = 1.0
_SHARPENING_EXPONENT = 3


def infer_industry(profiles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return (symbol, industry, predicted, confidence) for every profile.

    The model is a table of labelled profile counts per token and industry. Each token in a profile votes
    for its most frequent industry, with a weight that grows with that industry's share of the token's count.
    `confidence` is the predicted industry's share of the votes.

    A labelled profile's own contribution is subtracted from the counts first. This is exact leave-one-out
    cross-validation, so predictions on labelled profiles measure held-out accuracy. Subtracting one can only
    shift a token's vote to its second-ranked industry, so only the top two per token are needed.
    """
    joined_df = profiles.join(stocks.select("symbol", "description"), "symbol", "left")
    tokens = F.regexp_extract_all(
        ascii_lower(F.concat_ws(" ", "name", "description")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    profile_tokens = checkpoint(
        joined_df.select(
            "symbol",
            "industry",
            F.explode(F.array_union(tokens, F.lit([_PRIOR_TOKEN]))).alias("word"),
        )
    )

    is_labelled = F.col("industry") != ""
    counts = (
        profile_tokens.filter(is_labelled)
        .groupBy("word", F.col("industry").alias("predicted"))
        .count()
    )
    token_window = Window.partitionBy("word")
    rank = F.row_number().over(token_window.orderBy(F.desc("count"), "predicted"))
    top_two = counts.withColumns(
        {"users": F.sum("count").over(token_window), "place": rank}
    ).filter("place <= 2")
    candidates = top_two.groupBy("word", "users").agg(
        F.collect_list(F.struct("predicted", "count")).alias("leaders")
    )

    def score_leave_one_out(candidate: Column) -> Column:
        adjusted_count = candidate["count"] - (
            candidate["predicted"] == F.col("industry")
        ).cast("long")
        share = adjusted_count / (
            F.col("users") - is_labelled.cast("long") + _SMOOTHING
        )
        return F.struct(
            (-share).alias("minus_share"), candidate["predicted"].alias("predicted")
        )

    token_predictions = lookup_join(
        profile_tokens, checkpoint(candidates), "word"
    ).select(
        "symbol",
        F.array_min(F.transform("leaders", score_leave_one_out)).alias("choice"),
    )
    votes = (
        token_predictions.select("symbol", "choice.*")
        .filter("minus_share < 0")
        .groupBy("symbol", "predicted")
    )
    vote_totals = votes.agg(
        F.sum(F.pow(-F.col("minus_share"), _SHARPENING_EXPONENT)).alias("votes")
    )
    predictions = vote_totals.groupBy("symbol").agg(
        F.min_by("predicted", F.struct(-F.col("votes"), "predicted")).alias(
            "predicted"
        ),
        (F.max("votes") / F.sum("votes")).alias("confidence"),
    )
    return profiles.select("symbol", "industry").join(predictions, "symbol", "left")
