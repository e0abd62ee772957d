"""The profiling job: read the raw extract once, compute every profile, write the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from wardmart.operators import diagnose, profile
from wardmart.session import materialize


def run_profile_job(typed: DataFrame, out_dir: str, source: str, generated_at: _dt.datetime | None = None) -> DataFrame:
    """Write every profile, the data dictionary, chart data and the diagnosis document.

    The typed extract is checkpointed once so the profiles do not each re-read and re-parse the
    source. Returns the ranked quality issues.
    """
    typed = materialize(typed)
    out = out_dir.rstrip("/")

    def put(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{name}")

    card = profile.profile_cardinality(typed)
    put("profile_structure", profile.profile_structure(typed))
    put("profile_nulls", profile.profile_nulls(typed))
    put("profile_duplicates", profile.profile_duplicates(typed))
    put("profile_cardinality", card)
    put("profile_numeric", profile.profile_numeric(typed))
    put("profile_categorical", profile.profile_categorical(typed))
    put("profile_dates", profile.profile_dates(typed))
    put("profile_date_pair", profile.profile_date_pair(typed))
    put("profile_text_quality", profile.profile_text_quality(typed))
    put("profile_text_patterns", profile.profile_text_patterns(typed))
    put("data_dictionary", diagnose.data_dictionary(typed, cardinality=typed.sparkSession.read.parquet(f"{out}/profile_cardinality")))
    put("top_categories", profile.top_categories(typed))
    put("billing_histogram", profile.billing_histogram(typed))
    put("billing_density", profile.billing_density(typed))
    put("monthly_admission_series", profile.monthly_admission_series(typed))
    # The issue rules and the diagnosis document read the profiles written above.
    read = typed.sparkSession.read
    reports = {name: read.parquet(f"{out}/{name}") for name in ("profile_duplicates", "profile_text_quality", "profile_date_pair", "profile_dates")}
    metrics = diagnose.issue_metrics(typed, reports=reports)
    issues = diagnose.quality_issues(typed, metrics)
    put("quality_issues", issues)
    document = diagnose.diagnosis_document(typed, source, generated_at, reports=reports, metrics=metrics)
    document.coalesce(1).write.mode("overwrite").json(f"{out}/diagnosis_document")
    return typed.sparkSession.read.parquet(f"{out}/quality_issues")
