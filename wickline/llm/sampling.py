"""Deterministic, bounded-size sampling for model training."""

from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_SPARE_FACTOR, _SPARE_ROWS = 1.3, 50


def hash_to_unit_interval(key: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1], preserving order."""
    return key / 2.0**64 + 0.5


def collect_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    hash_col: str,
    rows_per_stratum: int,
    max_strata: int,
) -> list[Row]:
    """Collect up to `rows_per_stratum` rows with the smallest distinct hashes from each non-null stratum.

    The 64-bit hashes are uniform, so a distinct count gives a cutoff that shuffles and collects little more than the
    sample. Rows are sorted by stratum and hash. Raises ValueError if there are more than `max_strata` strata.
    """
    counts = (
        df.groupBy(stratum_col)
        .agg(F.approx_count_distinct(hash_col))
        .take(max_strata + 1)
    )
    if len(counts) > max_strata:
        raise ValueError(f"{stratum_col} has more than {max_strata} values")
    fractions = [
        F.when(
            F.col(stratum_col) == stratum,
            (_SPARE_FACTOR * rows_per_stratum + _SPARE_ROWS) / count,
        )
        for stratum, count in counts
    ]
    candidates_df = df.filter(
        hash_to_unit_interval(F.col(hash_col)) <= F.coalesce(*fractions, F.lit(-1))
    ).dropDuplicates([stratum_col, hash_col])
    sorted_rows = sorted(candidates_df.collect(), key=itemgetter(stratum_col, hash_col))
    return [
        row
        for _, group in groupby(sorted_rows, itemgetter(stratum_col))
        for row in islice(group, rows_per_stratum)
    ]
