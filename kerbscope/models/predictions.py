"""Logistic regression models for ticket rejection and vehicle reoffence.

Both models train only on data before a cut-off date and score the period after it. The actual
outcome is returned with the probability, so that every run can be evaluated on held-out data.
"""

from __future__ import annotations

from datetime import date
from string import ascii_uppercase, digits

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from kerbscope.functions.labels import parse_label_list
from kerbscope.functions.literals import day, double, text
from kerbscope.functions.times import date_of, hour_of
from kerbscope.offenders.vehicles import deduplicate_vehicle_records
from kerbscope.operators.frames import aggregate, assign, materialise
from kerbscope.session import new_work_folder
from kerbscope.sources.schema import NO_JUNCTION
from kerbscope.validation.backlog import get_dated_tickets

_CHAR_CLASS_CODES = "A" * len(ascii_uppercase) + "9" * len(digits)

# Categorical features available when a ticket is issued. Each value gets its own coefficient.
_TICKET_FEATURES = {
    "device": "device_id",
    "officer": "created_by_id",
    "station": "police_station",
    "junction": "junction_name",
    "mid_block": f"junction_name = {text(NO_JUNCTION)}",
    "district": "concat(rint(latitude * 50), ' ', rint(longitude * 50))",
    "vehicle_type": "upper(trim(vehicle_type))",
    "plate_shape": f"translate(vehicle_number, '{ascii_uppercase + digits}', '{_CHAR_CLASS_CODES}')",
    "has_note": "description IS NOT NULL",
    "hour": hour_of("created_datetime"),
}

# Feature hashing buckets. Collisions are rare for a city with about 10,000 feature values.
NUM_HASH_FEATURES = 2**17

# L2 regularisation strength, expressed as an equivalent number of training rows.
_L2_PENALTY = 4.0

# Training converges when the relative loss improvement drops below this, and fails otherwise.
_TOLERANCE = 1e-6
_MOST_ITERATIONS = 5000


def predict_rejection(
    records: DataFrame, cutoff: date, slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return ``rejection_probability`` and ``was_rejected`` for tickets from ``cutoff`` onwards."""
    feature_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in _TICKET_FEATURES.items()
    )
    violation_labels = parse_label_list("violation_type")
    tickets = materialise(
        get_dated_tickets(records).selectExpr(
            "id",
            f"{date_of('created_datetime')} < {day(cutoff)} AS is_past",
            """CASE validation_status WHEN 'rejected' THEN true WHEN 'approved' THEN false END
               AS was_rejected""",
            f"concat(array({feature_exprs}), {violation_labels}) AS traits",
        )
    )
    labelled = tickets.where("is_past AND was_rejected IS NOT NULL")
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=slots, binary=True
    )
    training = assign(
        hasher.transform(labelled), label="double(was_rejected)", weight="1"
    )
    scored = _with_probability(hasher.transform(tickets.where("NOT is_past")), training)
    return scored.selectExpr(
        "id", "was_rejected", "probability AS rejection_probability"
    )


def predict_reoffence(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each known vehicle's reoffence probability and outcome for the month from ``cutoff``.

    The model trains on vehicle histories as of a month earlier, labelled with that month's outcome.
    """
    dated = assign(deduplicate_vehicle_records(events), day=date_of("created_datetime"))
    vehicles = materialise(
        aggregate(
            dated,
            ["vehicle_number"],
            before=_vehicle_history_expr(f"add_months({day(cutoff)}, -1)"),
            now=_vehicle_history_expr(day(cutoff)),
        )
    )

    def select_snapshot(snapshot_col: str) -> DataFrame:
        return vehicles.select("vehicle_number", f"{snapshot_col}.*").where(
            "records > 0"
        )

    def with_features(histories: DataFrame) -> DataFrame:
        feature_expr = (
            "array(double(records > 1), ln(records), log1p(recent), log1p(idle_weeks))"
        )
        return assign(histories, figures=feature_expr).withColumn(
            "features", array_to_vector("figures")
        )

    # Most vehicles share one of a few histories, so train on distinct histories weighted by count.
    weighted_histories = aggregate(
        select_snapshot("before"),
        ["records", "recent", "idle_weeks", "returned"],
        weight="count(*)",
    )
    training = assign(with_features(weighted_histories), label="double(returned)")
    return _with_probability(
        with_features(select_snapshot("now")), training
    ).selectExpr(
        "vehicle_number",
        "records AS prior_records",
        "returned AS reoffended",
        "probability AS reoffence_probability",
    )


def _vehicle_history_expr(as_of: str) -> str:
    """Build SQL for a vehicle's history as of a date and whether it reoffended within a month."""
    return f"""named_struct(
        'records', count_if(day < {as_of}),
        'recent', count_if(day < {as_of} AND day >= add_months({as_of}, -1)),
        'idle_weeks', datediff({as_of}, max(day) FILTER (WHERE day < {as_of})) DIV 7,
        'returned', count_if(day >= {as_of} AND day < add_months({as_of}, 1)) > 0)"""


def _with_probability(cases: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``probability`` by logistic regression, or a smoothed base rate if labels do not vary."""
    training = materialise(training.select("features", "label", "weight"))
    totals = (
        aggregate(training, cases="sum(weight)", hits="sum(weight * label)")
        .fillna(0)
        .first()
    )
    if totals.hits in (0, totals.cases):
        return assign(cases, probability=double((totals.hits + 1) / (totals.cases + 2)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY / totals.cases,
        standardization=False,
        maxIter=_MOST_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(training)
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        raise RuntimeError(
            f"The model did not converge in {_MOST_ITERATIONS} iterations."
        )
    # Save and reload to drop the training summary, which would serialise the session into tasks.
    path = new_work_folder(cases.sparkSession, "model")
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(cases)
    return scored.withColumn("probability", vector_to_array("probability")[1])
