"""Predict a booking's stay type without its check-out date.

The model is log-linear with two terms. A hotel contributes its stay shares, shrunk towards a prior fitted to all
hotels. A booking's *context* (children flag, lead time and check-in temperature) contributes a lift per stay type: the
ratio of the observed count in that context to the count expected from the hotel shares alone. Computing lifts relative
to the hotel shares avoids confounding, such as also attributing a warm resort's long stays to temperature. Hotels are
stored as table rows rather than encoded in a feature vector, so the model scales to any number of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from staymix.functions import doubles, exprs
from staymix.functions.dates import lead_days
from staymix.functions.stays import (
    COUNT_COLUMNS,
    STAY_TYPES,
    lookup_by_label,
    count_by_type,
    argmax_label,
    total,
)
from staymix.functions.weather import band_top
from staymix.models.smoothing import fit_prior, smoothed_shares
from staymix.operators.bookings import classify, current_stays
from staymix.operators.profiles import add_up
from staymix.operators.skew import find_hot_keys, lookup_join, salted_join
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.operators.weather import get_current_readings
from staymix.outcome import Outcome, report_result
from staymix.schemas import BASELINE_YEAR, UPDATE_YEAR
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_paths

# Pseudocount added to both observed and expected bookings, which keeps the lifts of rare contexts close to 1.
_LIFT_PRIOR = 5
# Minimum prior weight, so that stay types absent from the training data keep a nonzero probability.
_MIN_WEIGHT = 1e-3

_CONTEXT_EXPR = f"""struct(
    withChildren,
    IF(date_time IS NULL, -1, int(least(2 * log2(greatest({lead_days()}, 0) + 1), 18))) AS lead_band,
    coalesce({band_top('avg_tmpr_c', width=10, lowest=-10, highest=30)}, -100) AS temperature_band)"""
_CONTEXT_DDL = (
    "context STRUCT<withChildren: BOOLEAN, lead_band: INT, temperature_band: INT>"
)


def examples(bookings: DataFrame, weather_log: DataFrame) -> DataFrame:
    """Return each current booking's ``id``, check-in year, hotel, ``context`` and ``stay_type`` label."""
    join_keys = ["hotel_id", "checkin_date"]
    stays = current_stays(
        bookings, *join_keys, "withChildren", "date_time", "stay_type"
    )
    weather = get_current_readings(weather_log).withColumnRenamed("day", "checkin_date")
    joined = salted_join(
        stays, weather, join_keys, find_hot_keys(classify(bookings), join_keys)
    )
    return joined.selectExpr(
        "id",
        "year(checkin_date) AS checkin_year",
        "hotel_id",
        f"{_CONTEXT_EXPR} AS context",
        "stay_type",
    )


def train(training_df: DataFrame, model: str) -> None:
    """Fit the model to the training examples and save it as three tables: ``hotels``, ``contexts`` and ``overall``."""
    counts = materialize(
        training_df.groupBy("hotel_id", "context").agg(*exprs(*count_by_type())),
        "training-cells",
    )
    hotel_counts = add_up(counts.filter("hotel_id IS NOT NULL"), "hotel_id")
    prior = [max(weight, _MIN_WEIGHT) for weight in fit_prior(hotel_counts)]
    prior_shares = doubles(weight / sum(prior) for weight in prior)
    hotels = hotel_counts.selectExpr(
        "hotel_id", f"array({', '.join(smoothed_shares(prior))}) AS shares"
    )
    by_context = counts.join(
        write_table(hotels, f"{model}/hotels"), "hotel_id", "left"
    ).groupBy("context")
    lifts = (
        f"(sum({count}) + {_LIFT_PRIOR}) / (sum({total()} * coalesce(shares, {prior_shares})[{i}]) + {_LIFT_PRIOR})"
        for i, count in enumerate(COUNT_COLUMNS)
    )
    write_table(
        by_context.agg(*exprs(f"array({', '.join(lifts)}) AS lifts")),
        f"{model}/contexts",
    )
    shares = (
        f"greatest(sum({count}) / sum({total()}), 1e-12)" for count in COUNT_COLUMNS
    )
    write_table(
        counts.selectExpr(
            f"{prior_shares} AS unseen_hotel", f"array({', '.join(shares)}) AS shares"
        ),
        f"{model}/overall",
    )


def score(df: DataFrame, model: str) -> DataFrame:
    """Add the saved model's ``p_<type>`` and ``predicted_stay_type`` to rows with a ``hotel_id`` and a ``context``."""
    spark = df.sparkSession
    hotels = spark.read.schema("hotel_id BIGINT, shares ARRAY<DOUBLE>").parquet(
        f"{model}/hotels"
    )
    contexts = spark.read.schema(f"{_CONTEXT_DDL}, lifts ARRAY<DOUBLE>").parquet(
        f"{model}/contexts"
    )
    # There are at most 2 x 20 x 6 contexts, so the table is safe to broadcast.
    joined = lookup_join(df, hotels, ["hotel_id"]).join(
        broadcast(contexts), "context", "left"
    )
    prior_shares = _read_overall_shares(spark, model).unseen_hotel
    scores = [
        f"coalesce(shares[{i}], {share!r}D) * coalesce(lifts[{i}], 1)"
        for i, share in enumerate(prior_shares)
    ]
    probabilities = (
        f"{expr} / ({' + '.join(scores)}) AS p_{kind.name}"
        for kind, expr in zip(STAY_TYPES, scores)
    )
    predicted_label = argmax_label(lambda kind: f"p_{kind.name}")
    return joined.selectExpr(*df.columns, *probabilities).selectExpr(
        "*", f"{predicted_label} AS predicted_stay_type"
    )


def classify_stays(
    spark: SparkSession,
    bookings: str,
    weather: str,
    model: str,
    training_year: int = BASELINE_YEAR,
    year: int = UPDATE_YEAR,
) -> Outcome:
    """Train a model on ``training_year``, save it, and score ``year`` with the saved model.

    Reports the scored year's mean log loss and that of a baseline that always predicts the overall training shares.
    """
    require_no_overlap(spark, model, bookings, weather)
    dataset = examples(
        read_bookings(spark, bookings, [*TALLY_INPUT_FIELDS, "date_time"]),
        read_log(spark, weather),
    )
    dataset = materialize(
        dataset.filter(f"checkin_year IN ({training_year}, {year})"), "examples"
    )
    train(dataset.filter(f"checkin_year = {training_year}"), model)
    scored = score(dataset.filter(f"checkin_year = {year}"), model)
    shares = dict(zip(STAY_TYPES, _read_overall_shares(spark, model).shares))
    losses = scored.selectExpr(
        f"avg(-ln({lookup_by_label('stay_type', lambda kind: f'p_{kind.name}')})) AS log_loss",
        f"avg(-ln({lookup_by_label('stay_type', lambda kind: f'{shares[kind]!r}D')})) AS overall_shares_log_loss",
    )
    predictions = scored.select(
        "id", "predicted_stay_type", *(f"p_{kind.name}" for kind in STAY_TYPES)
    )
    return report_result(predictions, **losses.first().asDict())


def stay_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stay types of the 2017 bookings with a model trained on 2016."""
    model = create_scratch_folder(spark, "stay-model")
    return classify_stays(
        spark, *table_paths(data_dir, "bookings", "weather_log"), model
    ).rows


def _read_overall_shares(spark: SparkSession, model: str):
    return (
        spark.read.schema("unseen_hotel ARRAY<DOUBLE>, shares ARRAY<DOUBLE>")
        .parquet(f"{model}/overall")
        .first()
    )
