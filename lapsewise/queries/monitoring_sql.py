"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from lapsewise.queries.inputs_sql import (
    VALIDATED_REQUESTS,
    DATASET,
    JSON_NUMBER,
    REQUESTS,
    SCORES,
    strict_json,
    utc_period,
)
from lapsewise.schemas import FEATURES

_FEATURE_VALUES = f"unnest({list(FEATURES)}), unnest([{', '.join(FEATURES)}])"
_MONTHLY_SCORES = (
    f"SELECT {utc_period('month', 'scored_at')} AS period, proba FROM ({SCORES})"
)


def drift_level(psi: str) -> str:
    """Build SQL that maps a population stability index (PSI) to a drift level."""
    return f"['stable', 'moderee', 'FORTE'][{_severity(psi)}]"


def request_drift_sql(period: str) -> str:
    """Build SQL for the PSI of each request feature in each period."""
    return _psi_sql(_request_bins_sql(period))


def _severity(psi: str) -> str:
    return f"1 + CAST({psi} > 0.10 AS INTEGER) + CAST({psi} > 0.25 AS INTEGER)"


def _verdict(psi: str) -> str:
    return f"""
        {drift_level(psi)} AS derive_globale,
        ['Aucune action.', 'Surveiller ; planifier un controle.',
         'Reentrainement conseille.'][{_severity(psi)}] AS recommandation
    """


def _bin_shares_sql(baseline_sql: str, current_sql: str) -> str:
    """Build SQL for the share of baseline and current rows in each bin.

    ``baseline_sql`` must return ``(feature, x)`` and ``current_sql`` ``(period, feature, x)``.
    """
    in_bin = (
        "v.feature = b.feature AND round(x, 9) >= coalesce(lo, '-inf') "
        "AND round(x, 9) < coalesce(hi, 'inf')"
    )
    return f"""
        WITH baseline(feature, x) AS ({baseline_sql}), batch(period, feature, x) AS ({current_sql}),
        edges AS (
            SELECT feature, size, list_sort(list_distinct([round(e, 9) FOR e IN deciles])) AS edges
            FROM (SELECT feature, count(*) AS size,
                         quantile_cont(x, {[step / 10 for step in range(11)]}) AS deciles
                  FROM baseline GROUP BY feature)
        ), bins AS (
            SELECT *, if(bin > 1, edges[bin], NULL) AS lo,
                   if(bin < len(edges) - 1, edges[bin + 1], NULL) AS hi
            FROM (SELECT *, CAST(unnest(range(1, greatest(len(edges), 2))) AS INTEGER) AS bin
                  FROM edges)
        ), expected AS (
            SELECT b.feature, bin, count(*) FILTER ({in_bin}) AS n_baseline,
                   greatest(n_baseline / count(*), 1e-6) AS p
            FROM bins AS b JOIN baseline AS v USING (feature) GROUP BY b.feature, bin
        ), observed AS (
            SELECT period, v.feature, bin, lo, hi, count(*) AS n_values,
                   count(*) FILTER ({in_bin}) AS n_current,
                   greatest(n_current / count(*), 1e-6) AS q
            FROM batch AS v LEFT JOIN bins AS b ON v.feature = b.feature
            GROUP BY period, v.feature, bin, lo, hi
        )
        SELECT *, (q - p) * ln(q / p) AS psi_term
        FROM observed LEFT JOIN expected USING (feature, bin)
    """


def _request_bins_sql(period: str) -> str:
    return _bin_shares_sql(
        f"SELECT {_FEATURE_VALUES} FROM ({DATASET})",
        f"SELECT {period}, {_FEATURE_VALUES} FROM ({REQUESTS})",
    )


def _psi_sql(bins_sql: str) -> str:
    return f"SELECT period, feature, n_values, sum(psi_term) AS psi FROM ({bins_sql}) GROUP BY ALL"


REQUEST_VALIDATION = f"SELECT * EXCLUDE (received_at) FROM ({VALIDATED_REQUESTS})"

DRIFT_REPORT = f"""
    SELECT feature, psi, {drift_level("psi")} AS etat, {_verdict("max(psi) OVER ()")}
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
    LEFT JOIN ({request_drift_sql("'all'")}) USING (feature)
"""

DRIFT_BIN_SHARES = f"""
    SELECT feature, bin, lo, hi, n_baseline, n_current, p, q, psi_term
    FROM ({_request_bins_sql("'all'")}) WHERE lo IS NOT NULL OR hi IS NOT NULL
"""

DRIFT_VERDICT_BY_MONTH = f"""
    SELECT period AS month_start, n_values AS n_requests, max(psi) AS max_psi,
           CAST(sum(CAST(psi > 0.10 AS INTEGER)) AS INTEGER) AS n_drifting, {_verdict("max(psi)")}
    FROM ({request_drift_sql(utc_period("month", "received_at"))}) GROUP BY period, n_values
"""

REQUEST_RANGE_CHECK = f"""
    SELECT feature, lowest, highest, count(*) AS n_values,
           count(*) FILTER (x < lowest) AS n_below, count(*) FILTER (x > highest) AS n_above
    FROM (SELECT {_FEATURE_VALUES} FROM ({REQUESTS})) AS batch(feature, x)
    JOIN (SELECT feature, min(x) AS lowest, max(x) AS highest
          FROM (SELECT {_FEATURE_VALUES} FROM ({DATASET})) AS baseline(feature, x)
          GROUP BY feature) USING (feature)
    GROUP BY feature, lowest, highest
"""

_SCORE_BINS = _bin_shares_sql(
    f"SELECT 'proba', proba FROM ({_MONTHLY_SCORES}) QUALIFY period = min(period) OVER ()",
    f"SELECT period, 'proba', proba FROM ({_MONTHLY_SCORES})",
)

SCORE_DRIFT = f"""
    SELECT period AS month_start, count(*) AS n_rows,
           count(*) FILTER (proba >= 0.5) / count(*) AS at_risk_share, psi,
           {drift_level("psi")} AS etat
    FROM ({_MONTHLY_SCORES}) JOIN ({_psi_sql(_SCORE_BINS)}) USING (period) GROUP BY period, psi
"""

RECORDED_AUC = f"""
    SELECT run_id, metric_name, auc
    FROM training_runs LEFT JOIN (
        SELECT run_id, member.key AS metric_name, TRY_CAST(member.value AS DOUBLE) AS auc
        FROM (SELECT run_id, {strict_json("metrics_json")} AS doc FROM training_runs),
             LATERAL json_each(doc) AS member
        WHERE json_type(doc) = 'OBJECT' AND member.key ILIKE '%auc%'
          AND member.type IN {JSON_NUMBER} AND auc > 0 AND auc <= 1
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY member.id) = 1
    ) USING (run_id)
"""


def _promotion_decisions_sql(tolerance: float) -> str:
    return f"""
        WITH RECURSIVE runs AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY run_at, run_id) AS turn
            FROM training_runs JOIN ({RECORDED_AUC}) USING (run_id) WHERE NOT isnan(auc_challenger)
        ), title(model_id, turn, champion_run_id, auc_champion) AS (
            SELECT model_id, turn, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
            FROM runs WHERE turn = 1
            UNION ALL
            SELECT model_id, turn + 1, if(fails, champion_run_id, run_id),
                   if(fails, auc_champion, auc)
            FROM (SELECT *, auc_challenger < auc_champion - {tolerance}e0 AS fails
                  FROM title JOIN runs USING (model_id, turn))
        )
        SELECT *, if(auc_challenger < auc_champion - {tolerance}e0, 'REJETE', 'PROMU') AS decision
        FROM title JOIN runs USING (model_id, turn)
    """


PROMOTION_REPLAY = f"""
    SELECT run_id, model_id, auc_challenger, champion_run_id, auc_champion, decision
    FROM ({_promotion_decisions_sql(0.01)})
"""

PROMOTION_HISTORY = f"""
    SELECT model_id, turn AS entry_no,
           strftime(make_timestamp(epoch_us(run_at)), '%Y-%m-%dT%H:%M:%S') AS date,
           nullif(data_source, '') AS source, round_even(auc_challenger, 4) AS auc_challenger,
           round_even(auc_champion, 4) AS auc_champion, decision
    FROM ({_promotion_decisions_sql(0.01)})
"""

CHAMPION_SLIDE = " UNION ALL ".join(f"""
    SELECT model_id, '{policy}' AS policy, count(*) AS n_runs,
           count(*) FILTER (decision = 'PROMU') AS n_promoted,
           max_by(run_id, turn) FILTER (decision = 'PROMU') AS champion_run_id,
           max_by(auc_challenger, turn) FILTER (decision = 'PROMU') AS final_auc,
           max(auc_challenger) FILTER (decision = 'PROMU') AS best_auc,
           best_auc - final_auc AS slide
    FROM ({_promotion_decisions_sql(tolerance)}) GROUP BY model_id
    """ for policy, tolerance in [("tolerant", 0.01), ("strict", 0.0)])
