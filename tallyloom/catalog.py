"""Registry of all jobs, grouped by purpose and indexed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyloom.plans.build.combined import combined_individuals
from tallyloom.plans.build.dictionary import (
    harmonisation_dictionary,
    variable_availability,
    variable_dictionary_build,
)
from tallyloom.plans.build.health import (
    health_analysis_ready,
    health_harmonise,
    health_item_scoring,
    health_model_ready,
    health_risk_band_rewrite,
    item_export_tidy,
    text_answers_normalise,
)
from tallyloom.plans.build.panel import (
    panel_analysis_ready,
    panel_core_build,
    panel_harmonise,
    panel_merge_csv_export,
    panel_model_ready,
    panel_standardise,
)
from tallyloom.plans.build.rebuild import survey_layers_rebuild
from tallyloom.plans.build.sheets import (
    activities_sheet_clean,
    feelings_sheet_clean,
    participation_harmonise,
    participation_sheet_clean,
    reasons_sheet_long,
)
from tallyloom.plans.inference.distress_models import (
    distress_anova,
    distress_fit_statistics,
    distress_interaction_regression,
    distress_model_card,
    distress_moderation_regression,
    distress_robust_regression,
    distress_wald_tests,
)
from tallyloom.plans.inference.group_tests import (
    distress_kruskal_wallis,
    distress_mann_whitney,
    risk_chi_square,
)
from tallyloom.plans.inference.panel_models import cross_survey_regression, panel_gee
from tallyloom.plans.monitoring.screening import (
    calibration_table,
    classification_summary,
    fairness_audit,
    prediction_quality,
    roc_pr_curve_points,
    subgroup_recall,
    threshold_sweep,
)
from tallyloom.plans.prediction.any_risk import (
    kept_model_batch_scoring,
    risk_boosted_trees,
    risk_feature_matrix,
    risk_logistic_balanced,
    risk_model_comparison,
    risk_random_forest,
    risk_stratified_split,
)
from tallyloom.plans.prediction.attribution import (
    attribution_dependence,
    global_feature_importance,
    grouped_attribution,
    linear_attribution,
    local_top_contributors,
    scenario_explanations,
)
from tallyloom.plans.prediction.problem_gambling import (
    problem_gambling_classifier,
    problem_model_coefficients,
    problem_model_cross_validation,
    problem_model_fairness,
    scenario_grid_scoring,
    sex_flip_contrast,
)
from tallyloom.plans.prediction.risk_study import (
    boosted_grouped_attribution,
    boosted_shapley_interactions,
    boosted_shapley_values,
    risk_boosted_study,
)
from tallyloom.plans.quality.profiles import (
    health_missing_reasons,
    missing_reason_distribution,
    missing_value_report,
    outlier_report,
    panel_box_numbers,
    respondent_sample,
    source_census,
)
from tallyloom.plans.quality.raw_checks import (
    approx_distinct_profile,
    approx_panel_quantiles,
    duplicate_report,
    invalid_code_report,
    note_term_inventory,
)
from tallyloom.plans.quality.validation import (
    harmonised_validation,
    harmonised_value_counts,
    sheet_validation,
)
from tallyloom.plans.reports.comparison import (
    age_profile_vs_published,
    combined_composition,
    triangulation_scaled,
    triangulation_table,
)
from tallyloom.plans.reports.dashboard import (
    dashboard_extracts_refresh,
    filter_options,
    overview_kpis,
)
from tallyloom.plans.reports.health import (
    distress_box_numbers,
    distress_density,
    distress_group_means,
    distress_prevalence,
    health_category_shares,
    health_insights_filtered,
    problem_gambling_by_group,
    risk_severity_crosstabs,
    sample_profile_table,
    sex_by_age_table,
    weighted_online_gambling,
)
from tallyloom.plans.reports.outcomes import (
    outcome_histograms,
    outcome_summaries,
    pooled_outcome_zscores,
)
from tallyloom.plans.reports.panel import (
    anxiety_trends,
    area_standardised_scores,
    geography_weighted_means,
    income_employment_table,
    panel_category_profile,
    panel_correlations,
    panel_retention,
    wave_summary,
)
from tallyloom.plans.reports.published import participation_insights_filtered
from tallyloom.plans.reports.sheets import (
    activity_gap_by_sex,
    feelings_profile,
    lottery_gap_by_age,
    participation_summary,
    top_gambling_reasons,
)
from tallyloom.streaming.panel import stream_monthly_mental_health, stream_panel_intake
from tallyloom.streaming.predictions import stream_prediction_monitor

JOB_GROUPS: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "build": (
        combined_individuals,
        variable_dictionary_build,
        variable_availability,
        harmonisation_dictionary,
        health_model_ready,
        health_analysis_ready,
        health_risk_band_rewrite,
        health_harmonise,
        health_item_scoring,
        text_answers_normalise,
        item_export_tidy,
        panel_standardise,
        panel_model_ready,
        panel_analysis_ready,
        panel_harmonise,
        panel_core_build,
        panel_merge_csv_export,
        survey_layers_rebuild,
        participation_sheet_clean,
        activities_sheet_clean,
        reasons_sheet_long,
        feelings_sheet_clean,
        participation_harmonise,
    ),
    "quality": (
        source_census,
        missing_value_report,
        missing_reason_distribution,
        health_missing_reasons,
        outlier_report,
        panel_box_numbers,
        respondent_sample,
        duplicate_report,
        invalid_code_report,
        note_term_inventory,
        approx_panel_quantiles,
        approx_distinct_profile,
        harmonised_validation,
        harmonised_value_counts,
        sheet_validation,
    ),
    "reports": (
        combined_composition,
        age_profile_vs_published,
        triangulation_table,
        triangulation_scaled,
        filter_options,
        overview_kpis,
        dashboard_extracts_refresh,
        sample_profile_table,
        health_category_shares,
        problem_gambling_by_group,
        sex_by_age_table,
        risk_severity_crosstabs,
        distress_prevalence,
        distress_group_means,
        distress_box_numbers,
        distress_density,
        health_insights_filtered,
        weighted_online_gambling,
        outcome_summaries,
        outcome_histograms,
        pooled_outcome_zscores,
        panel_retention,
        wave_summary,
        panel_correlations,
        panel_category_profile,
        anxiety_trends,
        geography_weighted_means,
        income_employment_table,
        area_standardised_scores,
        participation_summary,
        lottery_gap_by_age,
        top_gambling_reasons,
        activity_gap_by_sex,
        feelings_profile,
        participation_insights_filtered,
    ),
    "inference": (
        distress_interaction_regression,
        distress_robust_regression,
        distress_moderation_regression,
        distress_anova,
        distress_wald_tests,
        distress_model_card,
        distress_fit_statistics,
        risk_chi_square,
        distress_mann_whitney,
        distress_kruskal_wallis,
        cross_survey_regression,
        panel_gee,
    ),
    "prediction": (
        risk_feature_matrix,
        risk_stratified_split,
        risk_logistic_balanced,
        risk_random_forest,
        kept_model_batch_scoring,
        risk_boosted_trees,
        risk_model_comparison,
        linear_attribution,
        global_feature_importance,
        grouped_attribution,
        local_top_contributors,
        scenario_explanations,
        attribution_dependence,
        problem_gambling_classifier,
        problem_model_fairness,
        problem_model_cross_validation,
        problem_model_coefficients,
        scenario_grid_scoring,
        sex_flip_contrast,
        risk_boosted_study,
        boosted_shapley_values,
        boosted_grouped_attribution,
        boosted_shapley_interactions,
    ),
    "monitoring": (
        classification_summary,
        prediction_quality,
        roc_pr_curve_points,
        threshold_sweep,
        subgroup_recall,
        fairness_audit,
        calibration_table,
    ),
    "streaming": (
        stream_panel_intake,
        stream_monthly_mental_health,
        stream_prediction_monitor,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
