"""Business rules: time slots, cadence segments, lapses, retention actions and drift levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, when

# Time-of-day labels with inclusive start and end hours; any other hour is night.
TIMES_OF_DAY = (("Matin", 5, 11), ("Après-midi", 12, 17), ("Soir", 18, 22))
NIGHT = "Nuit"

# Cadence segments by ascending mean gap between orders, and their thresholds in days.
SEGMENTS = ("frequent", "regulier", "a risque")
SEGMENT_LIMITS = (10, 25)

# Aggregate function used to merge new orders into each customer state column.
STATE_AGGREGATIONS = {
    "nb_commandes": F.sum,
    "derniere_order_number": F.max,
    "somme_jours": F.sum,
    "nb_intervalles": F.sum,
    "derniere_maj": F.max,
}

# A customer who goes this many days without ordering has lapsed.
LAPSE_DAYS = 30

# Gaps between orders that are negative or exceed this value are treated as invalid.
MAX_GAP_DAYS = 365

# Minimum churn probability to flag a customer as at risk, and the action for each outcome.
RISK_THRESHOLD = 0.5
AT_RISK_ACTION = "Proposer une pause d'abonnement pour preserver la valeur client"
LOYAL_ACTION = "Aucune action - abonne fidele"

# Population stability index (PSI) thresholds, drift levels and the recommendation per level.
MODERATE_DRIFT, STRONG_DRIFT = 0.10, 0.25
DRIFT_LEVELS = ("stable", "moderee", "FORTE")
DRIFT_ADVICE = (
    "Aucune action.",
    "Surveiller ; planifier un controle.",
    "Reentrainement conseille.",
)


def time_slot(weekday: Column, hour: Column) -> Column:
    """Build the time dimension key, e.g. 314 for weekday 3, hour 14."""
    return weekday.cast("bigint") * 100 + hour


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day label; null and out-of-range hours default to night."""
    cases = [
        when(hour.between(start, end), label) for label, start, end in TIMES_OF_DAY
    ]
    return coalesce(*cases, lit(NIGHT))


def cadence_segment(
    total_days: Column, gap_count: Column, thresholds: tuple[int, int] = SEGMENT_LIMITS
) -> Column:
    """Segment a customer by mean gap, ``total_days / gap_count``; null if there are no gaps.

    Thresholds are inclusive, and scaling them instead of dividing keeps the comparison exact.
    """
    return when(
        gap_count > 0,
        _classify_by_thresholds(
            total_days, [gap_count * threshold for threshold in thresholds], SEGMENTS
        ),
    )


def lapse_label(gap_days: Column, lapse_days: int = LAPSE_DAYS) -> Column:
    """Return 1 if the gap is at least ``lapse_days``, or 0 if it is shorter or null."""
    return when(gap_days >= lapse_days, 1).otherwise(0)


def is_probability(value: Column) -> Column:
    """Check whether the value is in [0, 1]. NaN fails because Spark sorts it above every number."""
    return value.between(0, 1)


def retention_response_columns(
    probability: Column, threshold: float = RISK_THRESHOLD
) -> list[Column]:
    """Build the probability, at-risk flag and action columns. The flag uses the unrounded value."""
    at_risk = when(is_probability(probability), probability >= threshold)
    return [
        bround(probability, 3).alias("probabilite_churn"),
        at_risk.alias("a_risque"),
        when(at_risk, AT_RISK_ACTION)
        .when(~at_risk, LOYAL_ACTION)
        .alias("action_recommandee"),
    ]


def drift_level(psi: Column) -> Column:
    """Map a PSI value to a drift level. A null PSI returns null, never stable."""
    return _classify_by_thresholds(psi, (MODERATE_DRIFT, STRONG_DRIFT), DRIFT_LEVELS)


def drift_verdict(max_psi: Column) -> list[Column]:
    """Return the overall drift level and recommendation from the maximum PSI across features."""
    return [
        drift_level(max_psi).alias("derive_globale"),
        _classify_by_thresholds(
            max_psi, (MODERATE_DRIFT, STRONG_DRIFT), DRIFT_ADVICE
        ).alias("recommandation"),
    ]


def _classify_by_thresholds(
    value: Column, thresholds, labels: tuple[str, str, str]
) -> Column:
    lower, upper = thresholds
    low, middle, high = labels
    return (
        when(value <= lower, low).when(value <= upper, middle).when(value > upper, high)
    )
