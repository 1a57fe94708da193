"""Column roles and default thresholds.

No column name is built into an operator: every operator receives the item,
categorical and check columns it works on, usually through a ``SurveySpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SurveySpec:
    id_col: str = "response_id"
    person_col: str = "person_id"
    team_col: str = "team_id"
    wave_col: str = "wave"
    time_col: str = "submitted_at"
    arrival_col: str = "received_at"
    items: tuple[str, ...] = ("cared_about", "excited", "helpful_info", "trust_leadership", "morale")
    cats: tuple[str, ...] = ("business_unit", "job_level", "flsa", "tenure")
    # Attention checks and the answer each one instructs.
    checks: tuple[tuple[str, int], ...] = (("attention_check_1", 4), ("attention_check_2", 2))
    duration_col: str = "duration_s"
    text_col: str = "comments"

    @property
    def check_cols(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.checks)


@dataclass(frozen=True)
class Thresholds:
    """Default cut-offs of the screening, gating and alignment rules."""

    longstring_min_run: int = 3          # flag when the run exceeds max(p / 2, this)
    variability_min_sd: float = 0.2
    mahalanobis_cut: float = 3.8841      # sqrt of the 0.99 chi-square quantile, 5 dof
    mahalanobis_ridge: float = 1e-6
    entropy_min: float = 0.28
    speeder_fraction: float = 1.0 / 3.0
    min_flags: int = 2
    sparsity_max: float = 0.20
    variance_min_sd: float = 0.5
    skew_max: float = 2.0
    kurtosis_max: float = 7.0
    outlier_pct_max: float = 5.0
    collinear_r: float = 0.85
    missing_gap: float = 0.5
    composition_shift_max: float = 0.03
    confidence_pass: float = 0.90
    outlier_percentile: float = 0.90
    weak_fit_distance: float = 0.35
    ambiguity_posterior: float = 0.70
    high_z: float = 0.5
    low_z: float = -0.5


DEFAULT_SPEC = SurveySpec()
DEFAULT_THRESHOLDS = Thresholds()
