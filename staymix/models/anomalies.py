"""Per-hotel anomaly scores for bookings that pass the rule-based check for erroneous stays.

Each hotel gets histograms of stay length, party size and lead time, with bins that double in width. Each histogram is
shrunk towards a prior fitted to all hotels. Shrinkage is stronger for features that vary little between hotels, and
the prior dominates for hotels with few stays. Scoring is leave-one-out: a booking is excluded from its own histogram.
A value's score is -log10 of the probability of a bin at least as rare: 0 for the most frequent bin, and 3 for one in a
thousand. A booking's score is the sum of its three feature scores.
"""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import doubles, exprs
from staymix.functions.dates import lead_days
from staymix.models.smoothing import fit_prior
from staymix.operators.bookings import proper_stays
from staymix.operators.skew import lookup_join
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_table

# Maps each feature name to the column it scores.
_FEATURE_COLUMNS = {"length": "nights", "party": "party_size", "lead_time": "lead_days"}
# Bin 0 holds invalid values, bin 1 holds zero, and bin n starts at 2^(n-2). The last bin is open-ended.
_BINS = 12
# Minimum stays per hotel histogram (padded with pseudo-counts from the prior), and minimum pseudo-count per bin.
_LEAST_STAYS, _LEAST_BIN_STAYS = 100, 1e-3

_PARTY_SIZE_EXPR = """IF(
    srch_adults_cnt < 1 OR srch_children_cnt < 0, -1, bigint(srch_adults_cnt) + coalesce(srch_children_cnt, 0))"""


def anomaly_scores(bookings: DataFrame, alert_threshold: float = 2) -> DataFrame:
    """Return one row per current, valid stay with its three feature scores, their sum, and ``main_reason``.

    ``main_reason`` is null unless a feature score reaches ``alert_threshold``. ``party_size`` is -1 if there are no
    adults or the child count is negative. Negative party sizes and lead times are invalid and always reach the
    threshold. Null values score 0.
    """
    stays = proper_stays(
        bookings, "srch_adults_cnt", "srch_children_cnt", "date_time"
    ).selectExpr(
        "id",
        "hotel_id",
        "durationOfStay AS nights",
        f"{_PARTY_SIZE_EXPR} AS party_size",
        f"{lead_days()} AS lead_days",
    )
    bin_exprs = (
        f"{_bin(column)} AS {feature}_bin"
        for feature, column in _FEATURE_COLUMNS.items()
    )
    binned = materialize(stays.selectExpr("*", *bin_exprs), "binned-stays")
    score_exprs = (
        f"greatest({feature}_rarity[{feature}_bin], IF({feature}_bin = 0, {alert_threshold}D, 0D)) AS {feature}_score"
        for feature in _FEATURE_COLUMNS
    )
    scored = lookup_join(binned, _compute_bin_scores(binned), ["hotel_id"]).selectExpr(
        *stays.columns, *score_exprs
    )
    score_columns = [f"{feature}_score" for feature in _FEATURE_COLUMNS]
    cases = " ".join(
        f"WHEN {feature}_score THEN '{feature}'" for feature in _FEATURE_COLUMNS
    )
    reason = f"CASE greatest({', '.join(score_columns)}, {alert_threshold}) {cases} END"
    return scored.selectExpr(
        "*", f"{' + '.join(score_columns)} AS anomaly_score", f"{reason} AS main_reason"
    )


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each booking is for its hotel in stay length, party size and lead time."""
    return anomaly_scores(read_table(spark, data_dir, "bookings"))


def _bin(column: str) -> str:
    cases = " ".join(
        f"WHEN {column} >= {2 ** (index - 2)} THEN {index}"
        for index in range(_BINS - 1, 1, -1)
    )
    return f"CASE {cases} WHEN {column} = 0 THEN 1 WHEN {column} < 0 THEN 0 END"


def _compute_bin_scores(binned: DataFrame) -> DataFrame:
    """Return an array of leave-one-out scores, indexed by bin, for each hotel and feature."""
    count_exprs = (
        f"count_if({feature}_bin = {index}) AS {feature}_{index}"
        for feature in _FEATURE_COLUMNS
        for index in range(_BINS)
    )
    hotel_counts = materialize(
        binned.groupBy("hotel_id").agg(*exprs(*count_exprs)), "hotel-histograms"
    )
    histogram_exprs, score_exprs = [], []
    for feature in _FEATURE_COLUMNS:
        bin_columns = [f"{feature}_{index}" for index in range(_BINS)]
        prior_weights = fit_prior(hotel_counts, bin_columns)
        prior = doubles(max(weight, _LEAST_BIN_STAYS) for weight in prior_weights)
        prior_scale = f"greatest(({_LEAST_STAYS} - ({' + '.join(bin_columns)})) / {sum(prior_weights)!r}D, 1)"
        smoothed_counts = f"zip_with(array({', '.join(bin_columns)}), {prior}, (seen, weight) -> seen + weight * {prior_scale})"
        histogram_exprs.append(f"{smoothed_counts} AS {feature}")
        total_count = f"aggregate({feature}, -1D, (so_far, other) -> so_far + other)"
        tail_count = f"aggregate({feature}, bar - 1, (so_far, other) -> so_far + IF(other <= bar - 1, other, 0))"
        score = f"greatest(log10(try_divide({total_count}, {tail_count})), 0)"
        score_exprs.append(f"transform({feature}, bar -> {score}) AS {feature}_rarity")
    return hotel_counts.selectExpr("hotel_id", *histogram_exprs).selectExpr(
        "hotel_id", *score_exprs
    )
