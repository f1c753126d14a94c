"""Runnable jobs over one export folder: ``run_<name>(spark, data_dir) -> DataFrame``.

Each reads the raw tables it needs (cleaned or conformed through
``context``), applies the operators with their default parameters and returns
the result lazily where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import advise, buying, clean, eda, flags, opportunity, profile, records, registry
from tenderlens.operators.master import extended_features, write_conformed_rows
from tenderlens.plans import context as ctx
from tenderlens.plans import extracts, reports
from tenderlens.schemas import SOURCE_TABLES
from tenderlens.session import output_root


def _sources(spark, data_dir) -> dict[str, DataFrame]:
    return {n: ctx.raw(spark, data_dir, n) for n in SOURCE_TABLES}


# Cleaning -----------------------------------------------------------------

def run_clean_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.cleaned(spark, data_dir, "tenders")


def run_clean_awards(spark, data_dir):
    return clean.clean_awards(ctx.raw(spark, data_dir, "awards"))


def run_clean_awards_suppliers(spark, data_dir):
    return clean.clean_awards_suppliers(ctx.raw(spark, data_dir, "awards_suppliers"))


def run_clean_contracts(spark, data_dir):
    return clean.clean_and_report("contracts", ctx.raw(spark, data_dir, "contracts"))


def run_clean_parties(spark, data_dir):
    return clean.clean_parties(ctx.raw(spark, data_dir, "parties"))


def run_clean_tenderers(spark, data_dir):
    return clean.clean_tenderers(ctx.raw(spark, data_dir, "tender_tenderers"))


def run_clean_tender_documents(spark, data_dir):
    return clean.clean_tender_documents(ctx.raw(spark, data_dir, "tender_documents"))


def run_clean_contract_documents(spark, data_dir):
    return clean.clean_and_report("contract_documents", ctx.raw(spark, data_dir, "contract_documents"))


# Profiling ----------------------------------------------------------------

def run_profile_columns(spark, data_dir):
    return profile.profile_columns(_sources(spark, data_dir))


def run_profile_duplicates(spark, data_dir):
    return profile.profile_duplicates(_sources(spark, data_dir))


def run_profile_empty_columns(spark, data_dir):
    return profile.profile_empty_columns(_sources(spark, data_dir))


def run_profile_identifiers(spark, data_dir):
    return profile.profile_identifiers(_sources(spark, data_dir))


def run_profile_dtypes(spark, data_dir):
    # The types that the files themselves hold, not those that readers ask for.
    return profile.profile_dtypes(spark, {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in _sources(spark, data_dir)})


def run_profile_summary(spark, data_dir):
    return profile.profile_summary(_sources(spark, data_dir))


# Market reports over staging tables ----------------------------------------

def _m(spark, d):
    return ctx.cleaned(spark, d, "tenders")


def _c(spark, d):
    return ctx.cleaned(spark, d, "contracts")


def _a(spark, d):
    return ctx.cleaned(spark, d, "awards")


def _s(spark, d):
    return ctx.cleaned(spark, d, "awards_suppliers")


def run_province_ranking(spark, data_dir):
    return reports.province_ranking(_m(spark, data_dir), _c(spark, data_dir))


def run_tender_timing(spark, data_dir):
    return reports.tender_timing(_m(spark, data_dir), _c(spark, data_dir))


def run_supplier_concentration(spark, data_dir):
    return reports.supplier_concentration(_s(spark, data_dir), _a(spark, data_dir))


def run_red_flags_report(spark, data_dir):
    return reports.red_flags_report(_m(spark, data_dir), _c(spark, data_dir), _a(spark, data_dir),
                                    _s(spark, data_dir))


def run_value_benchmarks(spark, data_dir):
    return reports.value_benchmarks(_m(spark, data_dir), _c(spark, data_dir))


def run_duration_analysis(spark, data_dir):
    return reports.duration_analysis(_m(spark, data_dir), _c(spark, data_dir))


def run_top_buyers(spark, data_dir):
    return reports.top_buyers(_m(spark, data_dir), _c(spark, data_dir))


def run_market_trends(spark, data_dir):
    return reports.market_trends(_m(spark, data_dir), _c(spark, data_dir))


def run_top_suppliers(spark, data_dir):
    return reports.top_suppliers(_s(spark, data_dir), _a(spark, data_dir), _m(spark, data_dir))


# Exploratory reports -----------------------------------------------------

def run_tenders_by_period(spark, data_dir):
    return eda.tenders_by_period(_m(spark, data_dir))


def run_spend_by_province(spark, data_dir):
    return eda.spend_by_province(_m(spark, data_dir), _c(spark, data_dir))


def run_award_value_profile(spark, data_dir):
    return eda.award_value_profile(_a(spark, data_dir))


def run_category_box_stats(spark, data_dir):
    return eda.category_box_stats(_a(spark, data_dir), _m(spark, data_dir))


def run_top_categories(spark, data_dir):
    return eda.top_categories(_m(spark, data_dir), _a(spark, data_dir))


def run_method_stats(spark, data_dir):
    return eda.method_stats(_m(spark, data_dir))


def run_top_supplier_frequency(spark, data_dir):
    return eda.top_supplier_frequency(_s(spark, data_dir))


def run_duration_profile(spark, data_dir):
    return eda.duration_profile(_c(spark, data_dir))


def run_feature_correlation(spark, data_dir):
    return eda.feature_correlation(_a(spark, data_dir), _m(spark, data_dir))


def run_dashboard_overview(spark, data_dir):
    return eda.dashboard_overview(ctx.features_view(spark, data_dir))


def run_data_summary(spark, data_dir):
    return eda.data_summary(ctx.features_view(spark, data_dir))


def run_approx_distinct_counts(spark, data_dir):
    return eda.approx_distinct_counts(ctx.features_view(spark, data_dir),
                                      ctx.cleaned(spark, data_dir, "tender_tenderers"))


# Conformed rows and flags -------------------------------------------------

def run_build_master(spark, data_dir):
    """The conformed rows, also written as a table by tender year."""
    rows = ctx.master_rows(spark, data_dir)
    write_conformed_rows(rows, f"{_out(spark)}/conformed_rows")
    return rows


def run_master_features(spark, data_dir):
    return ctx.features_view(spark, data_dir)


def run_extended_features(spark, data_dir):
    out = extended_features(ctx.feature_rows(spark, data_dir))
    return out.select("ocid", "award_id", "supplier_name", "buyer_name", "category", "month", "quarter",
                      "month_sin", "month_cos", "quarter_sin", "quarter_cos", "buyer_category_tenders",
                      "supplier_category_awards")


def _register(spark, data_dir):
    return ctx._remember(spark, data_dir, "flag_register",
                         lambda: flags.flag_register(ctx.features_view(spark, data_dir)))


def run_rule_flags(spark, data_dir):
    return flags.rule_flags(ctx.features_view(spark, data_dir))


def run_statistical_outliers(spark, data_dir):
    return flags.statistical_outliers(ctx.features_view(spark, data_dir))


def run_supplier_share_flags(spark, data_dir):
    return flags.supplier_share_flags(ctx.features_view(spark, data_dir))


def run_quarterly_spikes(spark, data_dir):
    return flags.quarterly_spikes(ctx.features_view(spark, data_dir))


def run_flag_register(spark, data_dir):
    """The register, with its flagged rows also written as tables."""
    from tenderlens.plans import jobs
    rows = ctx._remember(spark, data_dir, "flagged_rows", lambda: flags.flag_rows(ctx.features_view(spark, data_dir)))
    return jobs.write_register(rows, _out(spark))


def _with_document(spark, df: DataFrame, name: str) -> DataFrame:
    """Write a one-row result as a JSON document too."""
    from tenderlens.plans import jobs
    df = df.persist()
    jobs.write_document(df, _out(spark), name)
    return df


def run_anomaly_summary(spark, data_dir):
    return _with_document(spark, flags.anomaly_summary(_register(spark, data_dir)), "anomaly_summary")


def run_anomaly_query(spark, data_dir):
    return flags.anomaly_query(_register(spark, data_dir))


def run_flag_breakdown(spark, data_dir):
    return flags.flag_breakdown(_register(spark, data_dir))


def run_official_recommendations(spark, data_dir):
    return flags.official_recommendations(_register(spark, data_dir))


# Opportunity matrix and advice ---------------------------------------------

def _matrix(spark, data_dir):
    return ctx._remember(spark, data_dir, "matrix",
                         lambda: opportunity.opportunity_matrix(ctx.features_view(spark, data_dir)))


def run_opportunity_matrix(spark, data_dir):
    """The matrix, also written with its best cells."""
    from tenderlens.plans import jobs
    m = _matrix(spark, data_dir)
    jobs.write_matrix(m, _out(spark))
    return m


def run_approx_opportunity_matrix(spark, data_dir):
    return opportunity.approx_opportunity_matrix(ctx.features_view(spark, data_dir))


def run_approx_cell_quantiles(spark, data_dir):
    return opportunity.approx_cell_quantiles(ctx.features_view(spark, data_dir))


def run_top_opportunities(spark, data_dir):
    return opportunity.top_opportunities(_matrix(spark, data_dir))


def run_opportunity_heatmap(spark, data_dir):
    return opportunity.opportunity_heatmap(_matrix(spark, data_dir))


def run_segment_benchmarks(spark, data_dir):
    return opportunity.segment_benchmarks(ctx.features_view(spark, data_dir))


def run_historic_estimate(spark, data_dir):
    return opportunity.historic_estimate(ctx.features_view(spark, data_dir))


def run_supplier_recommendations(spark, data_dir):
    return advise.supplier_recommendations(ctx.raw(spark, data_dir, "bid_profiles"),
                                           _matrix(spark, data_dir))


def run_timing_advice(spark, data_dir):
    return advise.timing_advice(ctx.raw(spark, data_dir, "bid_profiles"))


def run_bid_action_plans(spark, data_dir):
    return advise.bid_action_plans(ctx.raw(spark, data_dir, "bid_profiles"), run_supplier_recommendations(spark, data_dir),
                                   _matrix(spark, data_dir))


def run_policy_brief(spark, data_dir):
    return _with_document(spark, advise.policy_brief(_register(spark, data_dir)), "policy_brief")


# Incremental jobs ------------------------------------------------------------

def run_streaming_rule_flags(spark, data_dir):
    from tenderlens.streaming import incremental as inc
    return inc.streaming_rule_flags(spark, data_dir,
                                    inc.state_dir_for(output_root(spark), "rule_flags", data_dir))


def run_streaming_quarterly_spend(spark, data_dir):
    from tenderlens.streaming import incremental as inc
    return inc.streaming_quarterly_spend(spark, data_dir,
                                         inc.state_dir_for(output_root(spark), "quarterly_spend", data_dir))


# Scheduled jobs --------------------------------------------------------------

def _out(spark):
    return output_root(spark)


def run_load_staging_tables(spark, data_dir):
    from tenderlens.plans import jobs
    return jobs.load_staging_tables(spark, data_dir, f"{_out(spark)}/staging")


def run_staging_row_counts(spark, data_dir):
    from tenderlens.plans import jobs
    staging = f"{_out(spark)}/staging"
    jobs.load_staging_tables(spark, data_dir, staging)
    return jobs.staging_row_counts(spark, staging)


def run_anomaly_refresh(spark, data_dir):
    from tenderlens.plans import jobs
    return jobs.anomaly_refresh(spark, data_dir, _out(spark))


def run_matrix_refresh(spark, data_dir):
    from tenderlens.plans import jobs
    return jobs.matrix_refresh(spark, data_dir, _out(spark))


def run_full_refresh(spark, data_dir):
    from tenderlens.plans import jobs
    return jobs.full_refresh(spark, data_dir, _out(spark))


def run_report_workbook_tables(spark, data_dir):
    from tenderlens.plans import jobs
    return jobs.report_workbook_tables(spark, data_dir, _out(spark))


def run_sample_rows(spark, data_dir):
    from tenderlens.operators.features import sample_rows
    return sample_rows(ctx.features_view(spark, data_dir)).select(
        "ocid", "award_id", "supplier_name", "contract_value")


# Linked tables --------------------------------------------------------------

def run_check_table_links(spark, data_dir):
    tables = _sources(spark, data_dir)
    records.write_broken_rows(tables, output_root(spark))
    return records.check_links(tables)


def run_compile_tender_records(spark, data_dir):
    return records.tender_records(_sources(spark, data_dir))


def run_contract_value_growth(spark, data_dir):
    return records.value_growth(*[ctx.raw(spark, data_dir, n) for n in ("awards", "contracts", "tenders")])


def run_co_bidding_pairs(spark, data_dir):
    return records.co_bidding_pairs(run_clean_tenderers(spark, data_dir))


# Suppliers and extracts --------------------------------------------------------

def run_supplier_registry(spark, data_dir):
    return registry.supplier_registry(ctx.raw(spark, data_dir, "awards_suppliers"), ctx.raw(spark, data_dir, "tender_tenderers"))


def run_supplier_scorecards(spark, data_dir):
    return registry.supplier_scorecards(
        ctx.raw(spark, data_dir, "tender_tenderers"), ctx.raw(spark, data_dir, "awards_suppliers"),
        ctx.raw(spark, data_dir, "awards"), run_supplier_registry(spark, data_dir))


# Buyers ------------------------------------------------------------------------

def run_buyer_competition(spark, data_dir):
    return buying.buyer_competition(ctx.raw(spark, data_dir, "tenders"), run_clean_tenderers(spark, data_dir), ctx.raw(spark, data_dir, "awards"))


def run_split_awards(spark, data_dir):
    return buying.split_awards(*[ctx.raw(spark, data_dir, n) for n in ("tenders", "awards", "awards_suppliers")],
                               run_supplier_registry(spark, data_dir))


def run_tender_change_log(spark, data_dir):
    return buying.tender_change_log(ctx.raw(spark, data_dir, "tenders"))


def run_spend_forecast(spark, data_dir):
    return buying.spend_forecast(ctx.raw(spark, data_dir, "tenders"), ctx.raw(spark, data_dir, "awards"))


def run_sql_extract(spark, data_dir, text: str = extracts.AWARD_EXTRACT, **parameters):
    """The rows of an analyst's SQL text over the cleaned tables; the award extract by default."""
    tables = {"main_staging": _m(spark, data_dir), "awards_staging": _a(spark, data_dir),
              "awards_suppliers_staging": _s(spark, data_dir), "contracts_staging": _c(spark, data_dir)}
    return extracts.run_sql(spark, text, tables, {"min_value": 0, "buyer": None} | parameters)
